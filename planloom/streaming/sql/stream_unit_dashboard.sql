SELECT
    unit_id,
    count(*) AS n_disciplines,
    count(*) FILTER (approved) AS n_approved,
    count(*) FILTER (filled) AS n_annotated,
    max(update_ts) AS last_ts
FROM observations LEFT JOIN unit_members USING (wp_id)
WHERE recency = 1
GROUP BY ALL
