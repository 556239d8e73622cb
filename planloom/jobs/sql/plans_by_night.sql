-- The loaded plan versions, stamped as the first extraction of disciplines that sees them.
SELECT
    id,
    academic_plan_in_field_of_study,
    wp_in_academic_plan,
    greatest(run_date, first_night) + INTERVAL 1 HOUR AS update_ts
FROM loaded_plans, (
    SELECT min(run_date) AS first_night
    FROM (SELECT run_date FROM api_pages UNION SELECT run_date FROM api_documents)
)
WHERE first_night IS NOT NULL
