-- The unit rows after all nights.
SELECT * FROM su_wp
UNION ALL
SELECT fak_id, fak_title, wp_list, update_ts FROM load_unit_programs
