-- The stored plan versions in the same spelling. Malformed text has none.
SELECT
    id,
    recency,
    json_normalize(try_cast(coalesce(academic_plan_in_field_of_study, 'null') AS JSON))::TEXT
        AS entries,
    json_normalize(try_cast(coalesce(wp_in_academic_plan, 'null') AS JSON))::TEXT AS disciplines
FROM parsed_plans
