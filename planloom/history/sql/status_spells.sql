-- Each unbroken stay of a discipline in a status.
WITH points AS (
    SELECT id, update_ts, max(status) AS status FROM wp_detail GROUP BY ALL
), starts AS (
    SELECT *
    FROM points
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY id ORDER BY update_ts)
)
SELECT
    *,
    lead(update_ts) OVER in_time AS next_ts,
    lead(status) OVER in_time AS next_status,
    (epoch_us(next_ts) - epoch_us(update_ts)) / 86400e6 AS days
FROM starts
WINDOW in_time AS (PARTITION BY id ORDER BY update_ts)
