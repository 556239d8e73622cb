SELECT
    faculty_name,
    qualification,
    count(*) AS n_plans,
    n_plans
        - count(*) FILTER (laboriousness = MAP {'bachelor': 240, 'master': 120}[qualification])
        AS n_wrong,
    n_wrong / n_plans AS share
FROM plans_of_report_year LEFT JOIN up_description AS d ON d.id = ap_isu_id
GROUP BY faculty_name, qualification
