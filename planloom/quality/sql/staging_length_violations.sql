SELECT *, length(rtrim(bad_value, ' '))::INT AS n_chars, count(*) AS n_occurrences
FROM (
    SELECT 'wp_detail.discipline_code', discipline_code, 20 FROM wp_detail
    UNION ALL SELECT 'wp_detail.status', status, 5 FROM wp_detail
    UNION ALL SELECT 'up_detail.on_check', on_check, 20 FROM up_detail
    UNION ALL SELECT 'practice.discipline_code', discipline_code, 20 FROM fetched_practices
    UNION ALL SELECT 'practice.language', language, 20 FROM fetched_practices
    UNION ALL SELECT 'practice.ze_v_sem', ze_v_sem, 30 FROM fetched_practices
    UNION ALL SELECT 'practice.practice_base', practice_base, 20 FROM fetched_practices
    UNION ALL SELECT 'practice.structural_unit', structural_unit, 30 FROM fetched_practices
) AS t (column_name, bad_value, max_length)
WHERE n_chars > max_length
GROUP BY ALL
