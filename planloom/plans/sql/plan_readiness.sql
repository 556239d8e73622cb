SELECT
    plan_id,
    count(wp_id)::INT AS n_disciplines,
    (count(*) FILTER (status = 'AC'))::INT AS n_approved,
    (count(*) FILTER (status = 'AR'))::INT AS n_archived,
    (count(*) FILTER (status = 'EX'))::INT AS n_review,
    (count(*) FILTER (status = 'RE'))::INT AS n_returned,
    (count(wp_id) FILTER (label IS NULL))::INT AS n_in_work,
    (count(*) FILTER (description <> ''))::INT AS n_annotated,
    n_approved / nullif(n_disciplines, 0) AS approved_share,
    coalesce(approved_share = 1, false) AS is_ready
FROM (SELECT DISTINCT id AS plan_id FROM work_programs)
LEFT JOIN current_disciplines USING (plan_id)
LEFT JOIN state_names USING (status)
GROUP BY plan_id
