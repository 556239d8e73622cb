SELECT
    year,
    qualification,
    obs_date,
    (sum(count(*)) OVER so_far)::BIGINT AS running_total,
    (sum(count(*) FILTER (filled)) OVER so_far)::BIGINT AS running_filled,
    (sum(count(*) FILTER (approved)) OVER so_far)::BIGINT AS running_approved,
    running_filled / running_total AS filled_share,
    running_approved / running_total AS approved_share
FROM observations
JOIN (
    SELECT DISTINCT year, qualification, wp_id
    FROM dds_wp_up_cross JOIN listed_intakes ON ap_isu_id = up_id
    WHERE year IN (2023, 2024)
) USING (wp_id)
GROUP BY year, qualification, obs_date
WINDOW so_far AS (PARTITION BY year, qualification ORDER BY obs_date)
