SELECT
    obs_date,
    count(*) AS n_new,
    (sum(count(*)) OVER so_far)::BIGINT AS running_total,
    (sum(count(*) FILTER (filled)) OVER so_far)::BIGINT AS running_filled,
    (sum(count(*) FILTER (approved)) OVER so_far)::BIGINT AS running_approved,
    running_filled / running_total AS filled_share,
    running_approved / running_total AS approved_share
FROM observations
GROUP BY obs_date
WINDOW so_far AS (ORDER BY obs_date)
