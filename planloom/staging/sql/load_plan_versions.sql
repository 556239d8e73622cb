SELECT
    response_id,
    pos,
    id,
    nullif((r -> 'academic_plan_in_field_of_study')::TEXT, 'null')
        AS academic_plan_in_field_of_study,
    nullif((r -> 'wp_in_academic_plan')::TEXT, 'null') AS wp_in_academic_plan,
    n_disciplines,
    fetched_at AS update_ts
FROM fetched_plans AS f
WHERE 'null' IN (entries, disciplines) OR NOT EXISTS (
    SELECT 1
    FROM (
        SELECT id, entries, disciplines, DATE '-infinity' AS run_date FROM stored_plan_contents
        UNION ALL
        SELECT id, entries, disciplines, run_date FROM fetched_plans
    ) AS k
    WHERE k.id = f.id AND k.entries = f.entries AND k.disciplines = f.disciplines
        AND k.run_date < f.run_date
)
