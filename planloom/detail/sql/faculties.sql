-- The faculty of each registry entry.
SELECT
    faculty_name,
    try_cast(regexp_extract(faculty_id, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS faculty_id
FROM up_description
