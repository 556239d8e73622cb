-- The topics that each discipline needs, and those that it teaches.
SELECT DISTINCT
    id AS wp_id,
    role,
    try_cast(regexp_extract(topic, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS topic_id
FROM (
    SELECT id, 'needs' AS role, unnest(try_cast(prerequisites AS JSON) ->> '$[*].id') AS topic
    FROM wp_markup
    UNION ALL
    SELECT id, 'teaches', unnest(try_cast(outcomes AS JSON) ->> '$[*].id') FROM wp_markup
)
WHERE topic_id IS NOT NULL
