-- The documents that are an object with an integer id.
SELECT
    * EXCLUDE (body),
    try_cast(body AS JSON) AS r,
    try_cast(regexp_extract(request_key, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS requested,
    try_cast(regexp_extract(r ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS id
FROM api_documents
WHERE id IS NOT NULL
