WITH entries AS (
    SELECT id AS up_id, make_date(year, 9, 1) AS intake_date
    FROM (
        SELECT id, try_cast(regexp_extract(selection_year, '^ *[+-]?[0-9]+ *$') AS INT) AS year
        FROM up_description
    )
    WHERE year BETWEEN 1900 AND 2100
), held AS (
    SELECT DISTINCT up_id, intake_date, wp_id
    FROM entries
    JOIN listed_entries AS e USING (up_id)
    JOIN listed_disciplines USING (plan_id, recency)
    WHERE wp_id IS NOT NULL AND e.recency = (
        SELECT min(p.recency)
        FROM parsed_plans AS p
        WHERE p.id = e.plan_id AND p.update_ts < intake_date
    )
), judged AS (
    SELECT up_id, h.wp_id, arg_min(approved, recency) AS approved
    FROM held AS h LEFT JOIN observations AS o ON o.wp_id = h.wp_id AND o.update_ts < intake_date
    GROUP BY ALL
)
SELECT
    up_id,
    intake_date,
    count(wp_id) AS n_disciplines,
    count(*) FILTER (approved) AS n_approved,
    count(wp_id) - count(approved) AS n_unknown
FROM entries LEFT JOIN judged USING (up_id)
GROUP BY ALL
