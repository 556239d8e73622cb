-- The distinct observations of disciplines. Recency 1 is a discipline's latest.
SELECT
    *,
    id AS wp_id,
    coalesce(description <> '', false) AS filled,
    coalesce(status = 'AC', false) AS approved,
    strftime(update_ts, '%G-%V') AS iso_week,
    update_ts::DATE AS obs_date,
    row_number() OVER (
        PARTITION BY id
        ORDER BY update_ts DESC, status DESC, description DESC, title DESC, discipline_code DESC
    ) AS recency
FROM (SELECT DISTINCT * FROM wp_detail)
