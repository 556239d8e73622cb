SELECT state_name, count(*) AS n_plans FROM mart_up_wp GROUP BY ALL
