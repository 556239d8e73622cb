WITH latest AS (
    SELECT
        id,
        try_cast(regexp_extract(structural_unit, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS unit_id,
        try_cast(regexp_extract(year, '^ *[+-]?[0-9]+ *$') AS INT) AS year,
        qualification,
        '[]' IN (json(prerequisites)::TEXT, json(outcomes)::TEXT) AS is_unmarked,
        [
            try_cast(regexp_extract(e, '^ *[+-]?[0-9]+ *$') AS BIGINT)
            FOR e IN (editors::JSON ->> '$[*]')
        ] AS editor_ids
    FROM reload_practice JOIN api_pages USING (response_id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, pos DESC
    ) = 1
)
SELECT
    unit_id,
    year,
    qualification,
    unit_title,
    count(DISTINCT p.id) AS n_practices,
    count(DISTINCT p.id) FILTER (is_unmarked) AS n_unmarked,
    n_practices - count(DISTINCT p.id) FILTER (editor_id IS NOT NULL) AS n_without_editor,
    count(DISTINCT editor_id) AS n_editors,
    n_editors - count(DISTINCT e.id) AS n_unknown_editors
FROM (SELECT *, unnest(list_append(editor_ids, NULL)) AS editor_id FROM latest) AS p
LEFT JOIN dds_units AS u ON u.id = unit_id
LEFT JOIN dds_editors AS e ON e.id = editor_id
GROUP BY unit_id, year, qualification, unit_title
