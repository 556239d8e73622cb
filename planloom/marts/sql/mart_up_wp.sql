SELECT
    up_id,
    state_name,
    count(DISTINCT discipline_code) AS state_count,
    count(wp_description) AS annotated
FROM dds_up JOIN dds_wp_up_zip ON app_isu_id = up_id JOIN dds_wp USING (wp_id)
WHERE state_name IS NOT NULL
GROUP BY ALL
