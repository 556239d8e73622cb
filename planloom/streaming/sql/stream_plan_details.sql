SELECT id, response_id, on_check, ap_isu_id, laboriousness, n_fields, update_ts
FROM fetched_details ANTI JOIN up_detail USING (id)
WHERE id IN (SELECT id FROM work_programs WHERE id > 7220)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY update_ts, response_id) = 1
