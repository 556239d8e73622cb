SELECT
    up_id,
    count(*) AS n_disciplines,
    count(kept) AS n_bridged,
    1 - n_bridged / n_disciplines AS lost_share
FROM dds_wp_up_cross
LEFT JOIN (SELECT DISTINCT *, true AS kept FROM dds_wp_up_zip) USING (wp_id, up_id)
GROUP BY up_id
