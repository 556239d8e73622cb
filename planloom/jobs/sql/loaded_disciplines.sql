-- The discipline contents after all nights, each new one stamped by the night that found it.
WITH work_programs AS (
    SELECT * FROM plans_by_night
), found AS (
    SELECT
        wp_id AS id,
        left(discipline_code, 20) AS discipline_code,
        title,
        description,
        left(status, 20) AS status,
        min(update_ts) AS update_ts
    FROM ({{listed_disciplines}})
    GROUP BY ALL
)
SELECT * FROM wp_detail
UNION ALL
SELECT *
FROM (SELECT * FROM found WHERE COLUMNS(*) IS NOT NULL)
ANTI JOIN wp_detail USING (id, discipline_code, title, description, status)
