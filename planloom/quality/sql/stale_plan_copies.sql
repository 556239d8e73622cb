SELECT
    plan_id,
    wp_id,
    c.update_ts AS copied_ts,
    o.update_ts AS observed_ts,
    concat_ws(
        ',',
        IF(c.discipline_code IS DISTINCT FROM o.discipline_code, 'discipline_code', NULL),
        IF(c.title IS DISTINCT FROM o.title, 'title', NULL),
        IF(c.description IS DISTINCT FROM o.description, 'description', NULL),
        IF(c.status IS DISTINCT FROM o.status, 'status', NULL)
    ) AS stale_fields
FROM current_disciplines AS c JOIN observations AS o USING (wp_id)
WHERE o.recency = 1 AND observed_ts > copied_ts AND stale_fields <> ''
