SELECT
    * EXCLUDE (source_response_id, source_ts),
    IF(id IN (SELECT id FROM evaluation_tools), 'updated', 'inserted') AS action
FROM last_tools
UNION ALL
SELECT *, 'kept' FROM evaluation_tools ANTI JOIN last_tools USING (id)
