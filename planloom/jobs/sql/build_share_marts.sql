-- The marts' own statements, on staging as the last night leaves it.
WITH work_programs AS (
    SELECT * EXCLUDE (run_date) FROM loaded_plans
), su_wp AS (
    SELECT * FROM loaded_units
), up_detail AS (
    SELECT * FROM loaded_plan_details
), wp_detail AS (
    SELECT * FROM loaded_disciplines
), mart_rows (mart, n, share, filled) AS (
    SELECT 'share_plans_approved', n_plans, share, 0
    FROM ({{share_plans_approved}})
    UNION ALL
    SELECT 'share_plans_wrong_load', n_plans, share, 0
    FROM ({{share_plans_wrong_load}})
    UNION ALL
    SELECT 'progress_by_unit', running_total, approved_share, filled_share
    FROM ({{progress_by_unit}})
    UNION ALL
    SELECT 'progress_by_editor', running_total, approved_share, filled_share
    FROM ({{progress_by_editor}})
    UNION ALL
    SELECT 'progress_by_programme', running_total, approved_share, filled_share
    FROM ({{progress_by_programme}})
    UNION ALL
    SELECT 'progress_current_years', running_total, approved_share, filled_share
    FROM ({{progress_current_years}})
    UNION ALL
    SELECT 'progress_by_faculty', n_disciplines, approved_share, filled_share
    FROM ({{progress_by_faculty}})
    UNION ALL
    SELECT 'share_all_slices', n_disciplines, approved_share, filled_share
    FROM ({{share_all_slices}})
)
SELECT
    mart_name,
    count(mart) AS n_rows,
    coalesce(sum(n), 0)::BIGINT AS count_total,
    coalesce(sum(share), 0)::DOUBLE AS share_total,
    coalesce(sum(filled), 0)::DOUBLE AS filled_total
FROM (
    VALUES
        ('share_plans_approved'),
        ('share_plans_wrong_load'),
        ('progress_by_unit'),
        ('progress_by_editor'),
        ('progress_by_programme'),
        ('progress_current_years'),
        ('progress_by_faculty'),
        ('share_all_slices')
) AS marts (mart_name)
LEFT JOIN mart_rows ON mart = mart_name
GROUP BY mart_name
