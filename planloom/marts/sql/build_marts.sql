SELECT mart_name, n_rows, n_keys, coalesce(total, 0)::BIGINT AS control_total
FROM (
    SELECT 'mart_up_lab', count(*), count(DISTINCT app_isu_id), sum(laboriousness) FROM mart_up_lab
    UNION ALL
    SELECT 'mart_wp_statuses', count(*), count(DISTINCT wp_id), count_if(cop_state = 'AC')
    FROM mart_wp_statuses
    UNION ALL
    SELECT 'mart_su_wp', count(*), count(DISTINCT wp_id), sum(number_of_editors) FROM mart_su_wp
    UNION ALL
    SELECT 'mart_up_wp', count(*), count(DISTINCT up_id), sum(annotated) FROM mart_up_wp
) AS t (mart_name, n_rows, n_keys, total)
