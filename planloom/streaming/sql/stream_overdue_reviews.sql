SELECT
    id AS wp_id,
    update_ts AS review_from,
    update_ts + INTERVAL 30 DAY AS overdue_at,
    next_ts AS review_to,
    next_status
FROM status_spells
WHERE status = 'EX' AND coalesce(next_ts, (SELECT max(update_ts) FROM wp_detail)) > overdue_at
