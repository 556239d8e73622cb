WITH runs AS (
    SELECT
        endpoint,
        run_date,
        run_id,
        first(doc ->> 'count' ORDER BY fetched_at, response_id) FILTER (usable AND page_no = 1)
            AS announced,
        coalesce(list(DISTINCT page_no) FILTER (usable), []) AS numbers,
        count(*) FILTER (NOT usable) AS n_failed
    FROM parsed_pages
    GROUP BY ALL
), found AS (
    SELECT endpoint, run_date, run_id, count(*) AS n_all, count(DISTINCT id) AS n_distinct
    FROM page_records
    GROUP BY ALL
)
SELECT
    endpoint,
    run_date,
    run_id,
    IF(total >= 0, total, NULL) AS declared_count,
    declared_count // 10 + 1 AS expected_pages,
    expected_pages - len([n FOR n IN numbers IF n BETWEEN 1 AND total // 10 + 1]) AS missing_pages,
    n_failed,
    coalesce(n_all, 0) AS n_records,
    coalesce(n_distinct, 0) AS n_ids,
    coalesce(missing_pages = 0 AND n_ids = declared_count, false) AS is_complete
FROM (
    SELECT *, try_cast(regexp_extract(announced, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS total FROM runs
)
LEFT JOIN found USING (endpoint, run_date, run_id)
