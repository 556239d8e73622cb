WITH points AS (
    SELECT *, [discipline_code, title, description, status] AS content
    FROM observations
    QUALIFY recency = min(recency) OVER (PARTITION BY id, update_ts)
), changes AS (
    SELECT *
    FROM points
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY id ORDER BY update_ts)
)
SELECT
    id,
    discipline_code,
    title,
    description,
    status,
    update_ts AS valid_from,
    lead(update_ts) OVER (PARTITION BY id ORDER BY update_ts) AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
