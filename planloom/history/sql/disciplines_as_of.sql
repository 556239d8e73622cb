SELECT
    id,
    discipline_code,
    title,
    description,
    status,
    update_ts AS observed_ts,
    (
        SELECT min(later.update_ts)
        FROM wp_detail AS later
        WHERE later.id = o.id AND later.update_ts > TIMESTAMP '2023-09-01'
    ) AS next_ts
FROM observations AS o
WHERE update_ts <= TIMESTAMP '2023-09-01'
QUALIFY recency = min(recency) OVER (PARTITION BY id)
