SELECT * FROM last_tools
UNION ALL
SELECT *, NULL, NULL FROM evaluation_tools ANTI JOIN last_tools USING (id)
