-- The elements of usable pages that have an integer id.
SELECT
    * EXCLUDE (body, doc, results, pos),
    pos::INT AS pos,
    try_cast(regexp_extract(r ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS id
FROM (SELECT *, unnest(results) AS r, generate_subscripts(results, 1) AS pos FROM parsed_pages)
WHERE id IS NOT NULL
