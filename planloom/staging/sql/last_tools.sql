-- The last record of each fetched tool, typed.
SELECT
    id,
    r ->> 'type' AS tool_type,
    r ->> 'name' AS tool_name,
    r ->> 'description' AS description,
    IF(json_type(r, 'check_point') = 'BOOLEAN', r ->> 'check_point', NULL)::BOOLEAN AS check_point,
    try_cast(regexp_extract(r ->> 'deadline', '^ *[+-]?[0-9]+ *$') AS INT) AS deadline,
    try_cast(regexp_extract(r ->> 'semester', '^ *[+-]?[0-9]+ *$') AS INT) AS semester,
    try_cast(r ->> 'min' AS DECIMAL(9, 2)) AS min_points,
    try_cast(r ->> 'max' AS DECIMAL(9, 2)) AS max_points,
    r ->> 'descipline_sections' AS descipline_sections,
    r ->> 'evaluation_criteria' AS evaluation_criteria,
    try_cast(regexp_extract(r ->> 'wp_id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS wp_id,
    response_id AS source_response_id,
    fetched_at AS source_ts
FROM page_records
WHERE endpoint = 'tools'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
