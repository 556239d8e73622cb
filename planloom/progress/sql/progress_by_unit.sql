SELECT
    unit_id,
    iso_week,
    (sum(count(*)) OVER so_far)::BIGINT AS running_total,
    (sum(count(*) FILTER (filled)) OVER so_far)::BIGINT AS running_filled,
    (sum(count(*) FILTER (approved)) OVER so_far)::BIGINT AS running_approved,
    running_filled / running_total AS filled_share,
    running_approved / running_total AS approved_share
FROM observations
LEFT JOIN (SELECT DISTINCT fak_id AS unit_id, discipline_code FROM parsed_units)
    USING (discipline_code)
GROUP BY unit_id, iso_week
WINDOW so_far AS (PARTITION BY unit_id ORDER BY iso_week)
