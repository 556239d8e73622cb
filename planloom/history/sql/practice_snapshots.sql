-- Each practice's last record of each night, with the night after, if there is one.
SELECT * EXCLUDE (fetched_at, response_id, pos)
FROM fetched_practices
JOIN (
    SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS next_night
    FROM answered_nights
    WHERE endpoint = 'practice'
) USING (run_date)
QUALIFY row_number() OVER (
    PARTITION BY id, run_date ORDER BY fetched_at DESC, response_id DESC, pos DESC
) = 1
