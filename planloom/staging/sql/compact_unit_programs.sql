SELECT
    fak_id,
    fak_title,
    wp_list,
    min(update_ts) AS first_ts,
    max(update_ts) AS last_ts,
    count(*) AS n_rows,
    count(DISTINCT [update_ts]) AS n_loads
FROM su_wp
GROUP BY ALL
