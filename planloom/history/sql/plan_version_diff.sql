WITH readable AS (
    SELECT id AS plan_id, update_ts, recency
    FROM parsed_plans
    WHERE json_type(try_cast(wp_in_academic_plan AS JSON)) = 'ARRAY'
    QUALIFY row_number() OVER (
        PARTITION BY id, update_ts ORDER BY wp_in_academic_plan DESC, recency
    ) = 1
), steps AS (
    SELECT *, lag(recency) OVER (PARTITION BY plan_id ORDER BY update_ts) AS previous
    FROM readable
    QUALIFY previous IS NOT NULL
), sides AS (
    SELECT
        s.plan_id,
        s.update_ts,
        wp_id,
        first([status] ORDER BY pos) FILTER (d.recency = s.previous) AS was,
        first([status] ORDER BY pos) FILTER (d.recency = s.recency) AS became
    FROM steps AS s
    JOIN listed_disciplines AS d ON d.plan_id = s.plan_id AND d.recency IN (s.recency, s.previous)
    WHERE wp_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    plan_id,
    update_ts,
    wp_id,
    IF(was IS NULL, 'added', IF(became IS NULL, 'removed', 'status_changed')) AS change_type,
    was[1] AS old_status,
    became[1] AS new_status
FROM sides
WHERE was IS DISTINCT FROM became
