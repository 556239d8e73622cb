SELECT DISTINCT
    wp_id,
    discipline_code,
    wp_title,
    cop_state,
    state_name,
    fak_id AS unit_id,
    description AS wp_description,
    TIMESTAMP '2024-01-17 04:00:00' AS update_ts
FROM listed_disciplines
LEFT JOIN (SELECT DISTINCT discipline_code, wp_title, fak_id FROM parsed_units)
    USING (discipline_code)
LEFT JOIN dds_states ON status = cop_state
WHERE wp_id IS NOT NULL
