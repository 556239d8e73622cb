SELECT
    status AS from_status,
    next_status AS to_status,
    count(*) AS n_moves,
    count(DISTINCT id) AS n_disciplines,
    avg(days) AS mean_days,
    max(days) AS max_days
FROM status_spells
WHERE days IS NOT NULL
GROUP BY ALL
