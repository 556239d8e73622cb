WITH lead_times AS (
    SELECT
        wp_id,
        (epoch_us(min(update_ts) FILTER (approved)) - epoch_us(min(update_ts))) / 86400e6 AS days
    FROM observations
    GROUP BY ALL
)
SELECT
    unit_id,
    count(days) AS n_approved,
    count(*) - count(days) AS n_pending,
    quantile_cont(days, 0.5) AS median_days,
    quantile_cont(days, 0.9) AS p90_days
FROM lead_times LEFT JOIN unit_members USING (wp_id)
GROUP BY ALL
