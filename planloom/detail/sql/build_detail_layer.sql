SELECT 'editors' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_keys FROM dds_editors
UNION ALL SELECT 'states', count(*), count(DISTINCT id) FROM dds_states
UNION ALL SELECT 'units', count(*), count(DISTINCT id) FROM dds_units
UNION ALL SELECT 'up', count(*), count(DISTINCT app_isu_id) FROM dds_up
UNION ALL SELECT 'wp', count(*), count(DISTINCT wp_id) FROM dds_wp
UNION ALL SELECT 'wp_editor', count(*), count(DISTINCT wp_id) FROM dds_wp_editor
UNION ALL SELECT 'wp_up', count(*), count(DISTINCT wp_id) FROM dds_wp_up_zip
