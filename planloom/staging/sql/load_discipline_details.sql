SELECT *, TIMESTAMP '2024-01-17 01:00:00' AS update_ts
FROM (
    SELECT
        wp_id AS id,
        left(discipline_code, 20) AS discipline_code,
        title,
        description,
        left(status, 20) AS status
    FROM listed_disciplines
    EXCEPT
    SELECT * EXCLUDE (update_ts) FROM wp_detail
)
WHERE COLUMNS(*) IS NOT NULL
