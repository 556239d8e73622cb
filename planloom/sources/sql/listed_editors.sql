-- Each element of each unit row's list of editors.
SELECT
    wp_id,
    update_ts,
    try_cast(regexp_extract(e ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS editor_id,
    e ->> 'username' AS username,
    e ->> 'first_name' AS first_name,
    e ->> 'last_name' AS last_name,
    e ->> 'email' AS email,
    e ->> 'isu_number' AS isu_number
FROM (SELECT wp_id, update_ts, unnest(wp -> '$.editors[*]') AS e FROM parsed_units)
