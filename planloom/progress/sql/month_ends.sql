-- Each discipline's standing at the end of every month since it was first seen.
WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(update_ts)), date_trunc('month', max(update_ts)), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM wp_detail
)
SELECT
    month_start,
    wp_id,
    arg_min(filled, recency) AS filled,
    arg_min(approved, recency) AS approved,
    bool_or(o.approved) AS ever_approved
FROM months JOIN observations AS o ON update_ts < month_start + INTERVAL 1 MONTH
GROUP BY ALL
