-- Each element of each plan version's list of registry entries.
SELECT
    id AS plan_id,
    recency,
    update_ts,
    pos,
    e ->> 'ap_isu_id' AS up_text,
    try_cast(regexp_extract(up_text, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS up_id
FROM (SELECT *, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos FROM parsed_plans)
