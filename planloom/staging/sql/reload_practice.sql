SELECT * EXCLUDE (run_date, fetched_at)
FROM fetched_practices
WHERE run_date = (SELECT max(run_date) FROM api_pages WHERE endpoint = 'practice')
