WITH sized AS (
    SELECT plan_id, wp_id, count(*) OVER (PARTITION BY plan_id) AS size FROM current_disciplines
)
SELECT
    a.plan_id AS plan_a,
    b.plan_id AS plan_b,
    count(*)::INT AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM sized AS a JOIN sized AS b ON a.wp_id = b.wp_id AND a.plan_id < b.plan_id
GROUP BY plan_a, plan_b, a.size, b.size
HAVING n_shared >= 5 AND 5 * n_shared >= 4 * (a.size + b.size - n_shared)
