SELECT (row_number() OVER (ORDER BY status))::INT AS id, status AS cop_state, state_name
FROM (
    SELECT *
    FROM listed_statuses
    QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY status IS NULL, n DESC, status) = 1
)
