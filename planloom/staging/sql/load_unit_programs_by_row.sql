SELECT response_id, unit_pos, pos, fak_id, fak_title, wp_id, update_ts
FROM fetched_unit_rows ANTI JOIN stored_unit_contents USING (fak_id, content)
WHERE content LIKE '{%'
QUALIFY row_number() OVER (
    PARTITION BY fak_id, content ORDER BY update_ts, response_id, unit_pos, pos
) = 1
