-- Each discipline of each fetched unit with an integer id, and its content in one spelling.
WITH listings AS MATERIALIZED (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) -> '$[*]' AS units
    FROM api_documents
    WHERE endpoint = 'units'
), fetched AS MATERIALIZED (
    SELECT
        * EXCLUDE (u, units),
        try_cast(regexp_extract(u ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS fak_id,
        u ->> 'title' AS fak_title,
        u -> '$.work_programs[*]' AS elements
    FROM (SELECT *, unnest(units) AS u, generate_subscripts(units, 1) AS unit_pos FROM listings)
)
SELECT
    run_date,
    response_id,
    unit_pos::INT AS unit_pos,
    pos::INT AS pos,
    fak_id,
    fak_title,
    nullif(e::TEXT, 'null') AS wp_list,
    json_normalize(wp_list)::TEXT AS content,
    try_cast(regexp_extract(e ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS wp_id,
    IF(json_type(e, 'editors') = 'ARRAY', json_array_length(e, 'editors'), NULL)::INT AS n_editors,
    fetched_at AS update_ts
FROM (SELECT *, unnest(elements) AS e, generate_subscripts(elements, 1) AS pos FROM fetched)
WHERE fak_id IS NOT NULL
