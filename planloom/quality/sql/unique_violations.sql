SELECT *
FROM (
    SELECT
        'editors',
        editor_id::TEXT,
        count(DISTINCT [username, first_name, last_name, email, isu_number])
    FROM listed_editors
    WHERE editor_id IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT 'units', fak_id::TEXT, count(DISTINCT [fak_title, faculty_id::TEXT])
    FROM su_wp LEFT JOIN (SELECT DISTINCT * FROM faculties) ON faculty_name = fak_title
    GROUP BY ALL
    UNION ALL
    SELECT 'states', state_name, count(*) FROM listed_statuses GROUP BY ALL
) AS t (target, key_value, n_variants)
WHERE n_variants > 1
