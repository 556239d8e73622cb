SELECT
    s.id AS plan_id,
    s.fetched_at AS seen_ts,
    d.response_id AS detail_response_id,
    d.update_ts AS detail_ts,
    d.on_check
FROM (SELECT DISTINCT id, fetched_at FROM fetched_plans WHERE id > 7220) AS s
LEFT JOIN fetched_details AS d
    ON d.id = s.id AND d.update_ts BETWEEN s.fetched_at AND s.fetched_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY plan_id, seen_ts ORDER BY detail_ts, d.response_id) = 1
