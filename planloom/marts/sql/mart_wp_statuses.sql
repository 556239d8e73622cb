SELECT wp_id, update_ts, cop_state, wp_description FROM dds_wp WHERE cop_state IS NOT NULL
