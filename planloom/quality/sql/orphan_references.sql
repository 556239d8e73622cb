SELECT *, count(*) AS n_references
FROM (
    SELECT 'plan_without_detail', up_id::TEXT
    FROM listed_entries ANTI JOIN up_detail ON up_id = ap_isu_id
    UNION ALL
    SELECT 'plan_without_description', up_id::TEXT
    FROM listed_entries ANTI JOIN up_description ON up_id = id
    UNION ALL
    SELECT 'discipline_without_unit', discipline_code
    FROM listed_disciplines ANTI JOIN parsed_units USING (discipline_code)
    UNION ALL
    SELECT 'tool_without_discipline', wp_id::TEXT
    FROM evaluation_tools ANTI JOIN wp_detail ON wp_id = wp_detail.id
) AS t (check_name, missing_key)
WHERE missing_key IS NOT NULL
GROUP BY ALL
