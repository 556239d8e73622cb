SELECT * EXCLUDE (run_date, requested)
FROM fetched_details ANTI JOIN up_detail USING (id)
WHERE requested IN (SELECT id FROM work_programs WHERE id > 7220)
QUALIFY run_date = min(run_date) OVER (PARTITION BY id)
