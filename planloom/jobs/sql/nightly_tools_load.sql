WITH nights AS (
    SELECT run_date, bool_or(endpoint = 'units') AS is_reloaded
    FROM answered_nights
    WHERE endpoint IN ('tools', 'units')
    GROUP BY run_date
), tools AS (
    SELECT
        *,
        run_date = min(run_date) OVER (PARTITION BY id)
            AND id NOT IN (SELECT id FROM evaluation_tools) AS is_new
    FROM (SELECT DISTINCT run_date, id FROM page_records WHERE endpoint = 'tools')
), unit_sizes AS (
    SELECT
        *,
        coalesce(
            arg_max(n, run_date) FILTER (is_reloaded) OVER (
                ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ),
            (SELECT count(*) FROM su_wp)
        ) AS n_before
    FROM (
        SELECT run_date, is_reloaded, count(fak_id) AS n
        FROM nights LEFT JOIN fetched_unit_rows USING (run_date)
        GROUP BY ALL
    )
)
SELECT
    run_date,
    'evaluation_tools' AS table_name,
    count(*) FILTER (is_new) AS rows_inserted,
    count(*) FILTER (NOT is_new) AS rows_replaced,
    ((SELECT count(*) FROM evaluation_tools) + sum(rows_inserted) OVER (ORDER BY run_date))::BIGINT
        AS rows_after
FROM nights LEFT JOIN tools USING (run_date)
GROUP BY run_date
UNION ALL
SELECT run_date, 'su_wp', n, IF(is_reloaded, n_before, 0), IF(is_reloaded, n, n_before)
FROM unit_sizes
