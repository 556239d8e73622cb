SELECT *, length(rtrim(bad_value, ' '))::INT AS n_chars, count(*) AS n_occurrences
FROM (
    SELECT 'editors.username', username, 50 FROM listed_editors
    UNION ALL SELECT 'editors.first_name', first_name, 50 FROM listed_editors
    UNION ALL SELECT 'editors.last_name', last_name, 50 FROM listed_editors
    UNION ALL SELECT 'editors.email', email, 50 FROM listed_editors
    UNION ALL SELECT 'editors.isu_number', isu_number, 6 FROM listed_editors
    UNION ALL SELECT 'units.unit_title', fak_title, 100 FROM su_wp
    UNION ALL SELECT 'up.on_check', on_check, 20 FROM up_detail
    UNION ALL SELECT 'up.qualification', qualification, 20 FROM listed_intakes
    UNION ALL SELECT 'states.cop_state', status, 2 FROM listed_disciplines
) AS t (column_name, bad_value, max_length)
WHERE n_chars > max_length
GROUP BY ALL
