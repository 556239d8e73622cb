-- Each page with whether it is usable, and the elements of its results.
SELECT
    *,
    try_cast(body AS JSON) AS doc,
    coalesce(json_type(doc, '$.results') = 'ARRAY', false) AS usable,
    doc -> '$.results[*]' AS results
FROM api_pages
