WITH unfinished AS (
    SELECT
        wp_id,
        status,
        (SELECT count(DISTINCT plan_id) FROM listed_disciplines WHERE wp_id = o.wp_id) AS n_plans
    FROM observations AS o
    WHERE recency = 1 AND coalesce(status, '') NOT IN ('AC', 'AR')
)
SELECT
    editor_id,
    (row_number() OVER (PARTITION BY editor_id ORDER BY n_plans DESC, wp_id))::INT AS priority,
    unfinished.*
FROM unfinished JOIN (SELECT DISTINCT * FROM dds_wp_editor) USING (wp_id)
QUALIFY priority <= 5
