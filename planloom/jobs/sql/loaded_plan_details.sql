-- The plan details after all nights. Each night asks for the plans that were known before it.
SELECT * FROM up_detail
UNION ALL
SELECT id, ap_isu_id, on_check, laboriousness, academic_plan_in_field_of_study, update_ts
FROM fetched_details AS f ANTI JOIN up_detail USING (id)
WHERE EXISTS (
    SELECT 1 FROM loaded_plans AS p
    WHERE p.id = f.requested AND p.id > 7220 AND p.run_date < f.run_date
)
QUALIFY run_date = min(run_date) OVER (PARTITION BY id)
