SELECT * REPLACE (
    (SELECT count(DISTINCT editor_id) FROM dds_wp_editor WHERE wp_id = m.wp_id) AS number_of_editors
)
FROM mart_su_wp AS m
