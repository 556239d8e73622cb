WITH points AS (
    SELECT *, [academic_plan_in_field_of_study, wp_in_academic_plan] AS content
    FROM parsed_plans
    QUALIFY recency = min(recency) OVER (PARTITION BY id, update_ts)
), changes AS (
    SELECT *
    FROM points
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY update_ts)
)
SELECT
    id,
    (row_number() OVER in_time)::INT AS version_no,
    academic_plan_in_field_of_study,
    wp_in_academic_plan,
    update_ts AS valid_from,
    lead(update_ts) OVER in_time AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY update_ts)
