WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY month_start) - 1 AS month_no FROM month_ends
), shares AS (
    SELECT unit_id, month_no, avg(ever_approved::INT) AS share
    FROM numbered JOIN unit_members USING (wp_id)
    GROUP BY ALL
), fitted AS (
    SELECT
        unit_id,
        count(*)::INT AS n_months,
        regr_slope(share, month_no) AS b,
        regr_intercept(share, month_no) AS a,
        least(a + b * (max(month_no) + 3), 1) AS ahead
    FROM shares
    GROUP BY unit_id
)
SELECT
    unit_id,
    n_months,
    IF(abs(b) > 1e-9, b, 0) AS slope,
    IF(abs(a) > 1e-9, a, 0) AS intercept,
    IF(ahead > 1e-9, ahead, 0) AS forecast_share
FROM fitted
WHERE n_months >= 3
