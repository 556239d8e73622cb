WITH days AS (
    SELECT unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS day
    FROM observations
), standing AS (
    SELECT day, status, filled
    FROM days JOIN observations ON obs_date <= day
    QUALIFY recency = min(recency) OVER (PARTITION BY day, id)
)
SELECT
    day AS snapshot_date,
    coalesce(label, 'в работе') AS state_name,
    count(*) AS n_disciplines,
    count(*) FILTER (filled) AS n_annotated,
    n_disciplines / sum(n_disciplines) OVER (PARTITION BY day) AS share
FROM standing LEFT JOIN state_names USING (status)
GROUP BY day, label
