WITH cells (table_name, column_name, row_id, body) AS (
    SELECT 'work_programs', 'wp_in_academic_plan', id, wp_in_academic_plan FROM work_programs
    UNION ALL
    SELECT 'work_programs', 'academic_plan_in_field_of_study', id, academic_plan_in_field_of_study
    FROM work_programs
    UNION ALL
    SELECT 'up_detail', 'academic_plan_in_field_of_study', id, academic_plan_in_field_of_study
    FROM up_detail
    UNION ALL
    SELECT 'su_wp', 'wp_list', fak_id, wp_list FROM su_wp
), parsed AS (
    SELECT
        *,
        try_cast(nullif(body, 'NaN') AS JSON) AS doc,
        CASE
            WHEN table_name = 'su_wp' THEN list_append(doc ->> '$.editors[*].id', doc ->> 'id')
            WHEN table_name = 'up_detail' THEN doc ->> '$[*].year'
            WHEN column_name = 'wp_in_academic_plan' THEN doc ->> '$[*].id'
            ELSE doc ->> '$[*].ap_isu_id'
        END AS given,
        [regexp_extract(v, '^ *[+-]?[0-9]+ *$') FOR v IN given] AS digits,
        IF(table_name = 'up_detail', try_cast(digits AS INT[]), try_cast(digits AS BIGINT[]))
            AS integers
    FROM cells
    WHERE body IS NOT NULL
)
SELECT
    table_name,
    column_name,
    row_id,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(doc) <> IF(table_name = 'su_wp', 'OBJECT', 'ARRAY')
            OR json_type(doc, 'editors') NOT IN ('ARRAY', 'NULL') THEN 'wrong_shape'
        WHEN list_count(integers) < list_count(given) THEN 'not_integer'
    END AS reason,
    count(*) AS n_rows
FROM parsed
WHERE reason IS NOT NULL
GROUP BY ALL
