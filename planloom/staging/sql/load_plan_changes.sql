SELECT
    response_id,
    pos,
    id,
    IF(row_number() OVER arrival = 1, 'new', 'changed') AS reason,
    n_disciplines,
    fetched_at AS update_ts
FROM (
    SELECT * FROM fetched_plans
    UNION ALL BY NAME
    SELECT * FROM stored_plan_contents WHERE recency = 1
)
WINDOW arrival AS (PARTITION BY id ORDER BY fetched_at NULLS FIRST, response_id, pos)
QUALIFY response_id IS NOT NULL AND (
    entries IS DISTINCT FROM lag(entries) OVER arrival
    OR disciplines IS DISTINCT FROM lag(disciplines) OVER arrival
)
