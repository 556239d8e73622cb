SELECT
    up_id,
    state_name,
    count(DISTINCT discipline_code) AS state_count,
    count(DISTINCT discipline_code) FILTER (wp_description IS NOT NULL) AS annotated
FROM dds_wp_up_cross JOIN dds_wp USING (wp_id) SEMI JOIN dds_up ON app_isu_id = up_id
WHERE state_name IS NOT NULL
GROUP BY ALL
