-- Each status that plans list, with its state and how often it is listed.
SELECT status, coalesce(label, 'в работе') AS state_name, count(*) AS n
FROM listed_disciplines LEFT JOIN state_names USING (status)
GROUP BY ALL
