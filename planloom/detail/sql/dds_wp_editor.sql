SELECT wp_id, editor_id FROM listed_editors WHERE wp_id IS NOT NULL AND editor_id IS NOT NULL
