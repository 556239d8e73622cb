SELECT
    wp_id,
    semester,
    count(*) AS n_tools,
    count(*) FILTER (check_point) AS n_check_points,
    sum(min_points)::DECIMAL(19, 2) AS min_total,
    sum(max_points)::DECIMAL(19, 2) AS max_total,
    count(*) FILTER (min_points > max_points) AS n_inverted,
    first(deadline ORDER BY n_due DESC, deadline) AS busiest_week
FROM (
    SELECT *, count(deadline) OVER (PARTITION BY wp_id, semester, deadline) AS n_due
    FROM evaluation_tools
)
GROUP BY ALL
