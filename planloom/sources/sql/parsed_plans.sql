-- Each stored plan version with the elements of its two lists. An unreadable list has none.
SELECT
    *,
    row_number() OVER (
        PARTITION BY id
        ORDER BY update_ts DESC, academic_plan_in_field_of_study DESC, wp_in_academic_plan DESC
    ) AS recency,
    try_cast(academic_plan_in_field_of_study AS JSON) -> '$[*]' AS entries,
    try_cast(wp_in_academic_plan AS JSON) -> '$[*]' AS disciplines
FROM work_programs
