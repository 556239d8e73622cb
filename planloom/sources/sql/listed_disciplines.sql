-- Each element of each plan version's list of disciplines. Recency 1 is the latest version.
SELECT
    id AS plan_id,
    recency,
    update_ts,
    pos::INT AS pos,
    try_cast(regexp_extract(e ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS wp_id,
    e ->> 'discipline_code' AS discipline_code,
    e ->> 'title' AS title,
    e ->> 'description' AS description,
    e ->> 'status' AS status
FROM (
    SELECT *, unnest(disciplines) AS e, generate_subscripts(disciplines, 1) AS pos FROM parsed_plans
)
