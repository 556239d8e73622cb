SELECT
    row_number() OVER (ORDER BY id) AS fetch_order,
    id AS op_id,
    id IN (SELECT id FROM up_detail) AS already_stored,
    fetch_order > rank() OVER (ORDER BY id) AS is_repeat
FROM work_programs
WHERE id > 7220
