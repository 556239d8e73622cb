SELECT
    editor_id,
    iso_week,
    (sum(count(*)) OVER so_far)::BIGINT AS running_total,
    (sum(count(*) FILTER (filled)) OVER so_far)::BIGINT AS running_filled,
    (sum(count(*) FILTER (approved)) OVER so_far)::BIGINT AS running_approved,
    running_filled / running_total AS filled_share,
    running_approved / running_total AS approved_share
FROM observations
JOIN (SELECT DISTINCT * FROM dds_wp_editor) USING (wp_id)
GROUP BY editor_id, iso_week
WINDOW so_far AS (PARTITION BY editor_id ORDER BY iso_week)
