WITH declared (endpoint, expected) AS (
    VALUES
        ('plans', ['id', 'academic_plan_in_field_of_study', 'wp_in_academic_plan']),
        ('tools', [
            'id', 'type', 'name', 'description', 'check_point', 'deadline', 'semester', 'min',
            'max', 'descipline_sections', 'evaluation_criteria', 'wp_id'
        ])
    UNION ALL
    SELECT DISTINCT 'practice', json_keys(to_json(p))
    FROM (SELECT * EXCLUDE (run_date, fetched_at, response_id, pos) FROM fetched_practices) AS p
), fields AS (
    SELECT *, unnest(list_distinct(present || expected)) AS field_name
    FROM (SELECT endpoint, run_date, json_keys(r) AS present FROM page_records)
    JOIN declared USING (endpoint)
)
SELECT
    endpoint,
    field_name,
    IF(field_name IN present, 'unknown', 'missing') AS drift,
    count(*) AS n_records,
    min(run_date) AS first_date,
    max(run_date) AS last_date
FROM fields
WHERE NOT (field_name IN present AND field_name IN expected)
GROUP BY ALL
