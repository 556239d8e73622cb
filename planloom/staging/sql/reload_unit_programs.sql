SELECT * EXCLUDE (run_date, content, update_ts)
FROM fetched_unit_rows
WHERE run_date = (SELECT max(run_date) FROM api_documents WHERE endpoint = 'units')
