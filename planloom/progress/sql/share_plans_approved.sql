SELECT
    grouping(qualification) = 1 AS is_total,
    qualification,
    count(DISTINCT id) AS n_plans,
    count(DISTINCT id) FILTER (on_check = 'AC') AS n_approved,
    n_approved / nullif(n_plans, 0) AS share
FROM plans_of_report_year
GROUP BY ROLLUP (qualification)
