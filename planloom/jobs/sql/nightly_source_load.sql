WITH written AS (
    SELECT run_date, 'practice' AS table_name FROM fetched_practices
    UNION ALL
    SELECT run_date, 'work_programs' FROM load_plan_versions JOIN api_pages USING (response_id)
    UNION ALL
    SELECT run_date, 'su_wp' FROM load_unit_programs JOIN api_documents USING (response_id)
), nights AS (
    SELECT
        run_date,
        bool_or(endpoint = 'practice') AS is_refreshed,
        unnest(['practice', 'work_programs', 'su_wp']) AS table_name
    FROM answered_nights
    WHERE endpoint <> 'tools'
    GROUP BY run_date
), counted AS (
    SELECT nights.*, count(written.run_date) AS n
    FROM nights LEFT JOIN written USING (run_date, table_name)
    GROUP BY ALL
)
SELECT
    run_date,
    table_name,
    n AS rows_written,
    CASE table_name
        WHEN 'practice' THEN coalesce(arg_max(n, run_date) FILTER (is_refreshed) OVER so_far, 0)
        WHEN 'su_wp' THEN (SELECT count(*) FROM su_wp) + sum(n) OVER so_far
        ELSE (SELECT count(*) FROM work_programs) + sum(n) OVER so_far
    END::BIGINT AS rows_after
FROM counted
WINDOW so_far AS (PARTITION BY table_name ORDER BY run_date)
