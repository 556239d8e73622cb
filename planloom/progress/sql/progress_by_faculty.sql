SELECT
    faculty_name,
    month_start,
    count(*) AS n_disciplines,
    avg(filled::INT) AS filled_share,
    avg(approved::INT) AS approved_share
FROM month_ends
JOIN (SELECT DISTINCT faculty_name, wp_id FROM dds_wp_up_cross JOIN up_description ON id = up_id)
    USING (wp_id)
GROUP BY ALL
