SELECT
    id,
    version_no,
    valid_from,
    valid_to,
    IF(json_type(listed) = 'ARRAY', json_array_length(listed), NULL)::INT AS n_disciplines
FROM (SELECT *, try_cast(wp_in_academic_plan AS JSON) AS listed FROM scd2_plan_history)
WHERE valid_from <= TIMESTAMP '2023-09-01'
QUALIFY version_no = max(version_no) OVER (PARTITION BY id)
