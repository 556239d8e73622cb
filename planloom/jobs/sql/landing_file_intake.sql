WITH judged (source_table, response_id, endpoint, body, is_ok, candidates) AS (
    SELECT 'api_pages', response_id, endpoint, body, usable, results FROM parsed_pages
    UNION ALL
    SELECT
        'api_documents',
        response_id,
        endpoint,
        body,
        IF(
            endpoint = 'units',
            json_type(doc) = 'ARRAY',
            response_id IN (SELECT response_id FROM document_records)
        ),
        IF(endpoint = 'units', doc -> '$[*]', [doc])
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM api_documents)
)
SELECT
    source_table,
    response_id,
    endpoint,
    CASE
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN body = 'NaN' OR NOT json_valid(body) THEN 'malformed'
        WHEN is_ok THEN 'ok'
        ELSE 'wrong_shape'
    END AS verdict,
    IF(is_ok, list_count([
        try_cast(regexp_extract(c ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) FOR c IN candidates
    ]), 0)::INT AS n_records,
    IF(is_ok, len(candidates) - n_records, 0)::INT AS n_rejected
FROM judged
