SELECT
    ap_isu_id AS app_isu_id,
    on_check,
    laboriousness,
    year,
    qualification,
    TIMESTAMP '2024-01-17 04:00:00' AS update_ts
FROM listed_intakes
