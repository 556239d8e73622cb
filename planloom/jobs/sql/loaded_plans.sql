-- The plan versions after all nights, each with the night that added it.
SELECT *, DATE '-infinity' AS run_date FROM work_programs
UNION ALL
SELECT id, academic_plan_in_field_of_study, wp_in_academic_plan, update_ts, run_date
FROM load_plan_versions JOIN api_pages USING (response_id)
