-- The disciplines of each plan's latest version, each as first listed.
SELECT *
FROM listed_disciplines
WHERE recency = 1 AND wp_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY plan_id, wp_id ORDER BY pos) = 1
