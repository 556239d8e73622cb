-- The nights on which each endpoint gave any response.
SELECT run_date, endpoint FROM api_pages WHERE endpoint IN ('practice', 'plans', 'tools')
UNION
SELECT run_date, endpoint FROM api_documents WHERE endpoint = 'units'
