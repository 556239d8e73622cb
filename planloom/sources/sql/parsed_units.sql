-- Each unit row with the fields of its discipline, all null unless that is a JSON object.
SELECT
    *,
    try_cast(wp_list AS JSON) AS wp,
    try_cast(regexp_extract(wp ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS wp_id,
    wp ->> 'title' AS wp_title,
    wp ->> 'discipline_code' AS discipline_code
FROM su_wp
