SELECT
    endpoint,
    time_bucket(INTERVAL 10 MINUTE, fetched_at) - to_minutes(earlier) AS window_start,
    count(*) AS n_responses,
    count(*) FILTER (NOT usable) AS n_failed,
    coalesce(sum(n), 0)::BIGINT AS n_records,
    n_failed / n_responses AS failed_share
FROM (SELECT *, unnest([0, 10, 20]) AS earlier FROM parsed_pages)
LEFT JOIN (SELECT response_id, count(*) AS n FROM page_records GROUP BY ALL) USING (response_id)
GROUP BY endpoint, window_start
