-- The usable plan detail documents, typed.
SELECT
    run_date,
    requested,
    response_id,
    id,
    try_cast(regexp_extract(r ->> 'ap_isu_id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS ap_isu_id,
    r ->> 'on_check' AS on_check,
    try_cast(regexp_extract(r ->> 'laboriousness', '^ *[+-]?[0-9]+ *$') AS INT) AS laboriousness,
    nullif(fields::TEXT, 'null') AS academic_plan_in_field_of_study,
    IF(json_type(fields) = 'ARRAY', json_array_length(fields), NULL)::INT AS n_fields,
    fetched_at AS update_ts
FROM (SELECT *, r -> 'academic_plan_in_field_of_study' AS fields FROM document_records)
WHERE endpoint = 'plan_detail'
