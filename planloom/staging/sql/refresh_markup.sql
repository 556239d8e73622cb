WITH fetched AS (
    SELECT
        id,
        r ->> 'title' AS title,
        try_cast(regexp_extract(r ->> 'discipline_code', '^ *[+-]?[0-9]+ *$') AS BIGINT)
            AS discipline_code,
        nullif(json_normalize(r -> 'prerequisites')::TEXT, 'null') AS prerequisites,
        nullif(json_normalize(r -> 'outcomes')::TEXT, 'null') AS outcomes,
        IF(id IN (SELECT id FROM wp_markup), 'updated', 'inserted') AS action
    FROM document_records
    WHERE endpoint = 'markup' AND requested IN (SELECT discipline_code FROM markup_worklist)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT
    * EXCLUDE (action, needs, teaches),
    IF(json_type(needs) = 'ARRAY', json_array_length(needs), NULL)::INT AS n_prerequisites,
    IF(json_type(teaches) = 'ARRAY', json_array_length(teaches), NULL)::INT AS n_outcomes,
    action
FROM (
    SELECT *, try_cast(prerequisites AS JSON) AS needs, try_cast(outcomes AS JSON) AS teaches
    FROM (
        SELECT * FROM fetched
        UNION ALL
        SELECT *, 'kept' FROM wp_markup ANTI JOIN fetched USING (id)
    )
)
