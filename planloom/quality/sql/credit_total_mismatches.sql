WITH registry AS (
    SELECT
        id,
        try_cast(regexp_extract(total_intensity, '^ *[+-]?[0-9]+ *$') AS INT) AS registry_total
    FROM up_description
)
SELECT
    p.id AS plan_id,
    coalesce(p.ap_isu_id, r.id) AS up_id,
    CASE
        WHEN r.id IS NULL THEN 'no_description'
        WHEN p.id IS NULL THEN 'no_detail'
        WHEN laboriousness IS NULL OR registry_total IS NULL THEN 'not_comparable'
        WHEN laboriousness <> registry_total THEN 'differs'
    END AS finding,
    laboriousness,
    registry_total,
    laboriousness::BIGINT - registry_total AS difference
FROM (SELECT * FROM ranked_details WHERE recency = 1) AS p
FULL JOIN registry AS r ON p.ap_isu_id = r.id
WHERE finding IS NOT NULL
