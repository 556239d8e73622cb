-- Each element of each detail document's list of fields of study.
SELECT
    *,
    try_cast(regexp_extract(e ->> 'year', '^ *[+-]?[0-9]+ *$') AS INT) AS year,
    e ->> 'qualification' AS qualification
FROM (
    SELECT *, unnest(try_cast(academic_plan_in_field_of_study AS JSON) -> '$[*]') AS e
    FROM ranked_details
)
