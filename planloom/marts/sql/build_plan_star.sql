WITH held AS (
    SELECT DISTINCT
        id AS plan_id,
        version_no,
        try_cast(regexp_extract(e ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS wp_id,
        valid_from,
        valid_to
    FROM (
        SELECT *, unnest(try_cast(wp_in_academic_plan AS JSON) -> '$[*]') AS e FROM scd2_plan_history
    )
    WHERE wp_id IS NOT NULL
), stretches AS (
    SELECT
        id AS wp_id,
        valid_from AS discipline_from,
        valid_to AS discipline_to,
        status,
        coalesce(description, '') <> '' AS is_annotated
    FROM scd2_discipline_merge
    UNION ALL
    SELECT wp_id, NULL, min(update_ts), NULL, NULL
    FROM held LEFT JOIN wp_detail ON id = wp_id
    GROUP BY wp_id
)
SELECT
    plan_id,
    version_no,
    wp_id,
    greatest(valid_from, discipline_from) AS valid_from,
    least(valid_to, discipline_to) AS valid_to,
    discipline_from,
    status,
    is_annotated
FROM held JOIN stretches USING (wp_id)
WHERE coalesce(discipline_from < held.valid_to, true)
    AND coalesce(held.valid_from < discipline_to, true)
