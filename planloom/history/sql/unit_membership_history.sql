WITH loads AS (
    SELECT *, row_number() OVER in_time AS load_no, lead(update_ts) OVER in_time AS next_ts
    FROM (SELECT DISTINCT fak_id, update_ts FROM su_wp)
    WINDOW in_time AS (PARTITION BY fak_id ORDER BY update_ts NULLS FIRST)
), islands AS (
    SELECT
        l.*,
        wp_id,
        load_no - row_number() OVER (PARTITION BY l.fak_id, wp_id ORDER BY load_no) AS island
    FROM (SELECT DISTINCT fak_id, update_ts, wp_id FROM parsed_units WHERE wp_id IS NOT NULL) AS u
    JOIN loads AS l ON l.fak_id = u.fak_id AND l.update_ts IS NOT DISTINCT FROM u.update_ts
)
SELECT
    fak_id,
    wp_id,
    (row_number() OVER (PARTITION BY fak_id, wp_id ORDER BY island))::INT AS spell_no,
    first(update_ts ORDER BY load_no) AS joined_ts,
    last(next_ts ORDER BY load_no) AS left_ts,
    count(*)::INT AS n_loads,
    left_ts IS NULL AS is_current
FROM islands
GROUP BY fak_id, wp_id, island
