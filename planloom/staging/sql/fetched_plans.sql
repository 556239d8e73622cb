-- The plan records, with both lists in one spelling. A missing list is spelled null.
SELECT
    *,
    coalesce(json_normalize(r -> 'academic_plan_in_field_of_study')::TEXT, 'null') AS entries,
    coalesce(json_normalize(r -> 'wp_in_academic_plan')::TEXT, 'null') AS disciplines,
    IF(disciplines LIKE '[%', json_array_length(disciplines), NULL)::INT AS n_disciplines
FROM page_records
WHERE endpoint = 'plans'
