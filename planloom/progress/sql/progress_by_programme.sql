SELECT
    edu_program_id,
    selection_year,
    iso_week,
    (sum(count(*)) OVER so_far)::BIGINT AS running_total,
    (sum(count(*) FILTER (filled)) OVER so_far)::BIGINT AS running_filled,
    (sum(count(*) FILTER (approved)) OVER so_far)::BIGINT AS running_approved,
    running_filled / running_total AS filled_share,
    running_approved / running_total AS approved_share
FROM observations
JOIN (
    SELECT DISTINCT edu_program_id, selection_year, wp_id
    FROM dds_wp_up_cross JOIN up_description ON id = up_id
) USING (wp_id)
GROUP BY edu_program_id, selection_year, iso_week
WINDOW so_far AS (PARTITION BY edu_program_id, selection_year ORDER BY iso_week)
