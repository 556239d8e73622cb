SELECT response_id, pos, id, n_disciplines, fetched_at AS update_ts
FROM fetched_plans ANTI JOIN stored_plan_contents USING (id, entries, disciplines)
QUALIFY row_number() OVER (
    PARTITION BY id, entries, disciplines ORDER BY fetched_at, response_id, pos
) = 1
