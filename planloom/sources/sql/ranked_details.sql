-- The stored detail documents. Recency 1 is a plan's latest.
SELECT
    *,
    row_number() OVER (
        PARTITION BY id
        ORDER BY
            update_ts DESC, ap_isu_id DESC, on_check DESC, laboriousness DESC,
            academic_plan_in_field_of_study DESC
    ) AS recency
FROM up_detail
