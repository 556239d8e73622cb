SELECT
    * EXCLUDE (n_rows),
    n_rows * (SELECT count(*) FROM dds_wp_editor AS e WHERE e.wp_id = g.wp_id) AS number_of_editors
FROM (
    SELECT
        wp_id,
        discipline_code,
        wp_title,
        state_name,
        unit_title,
        (wp_description IS NOT NULL)::SMALLINT AS description_flag,
        count(*) AS n_rows
    FROM dds_wp LEFT JOIN dds_units ON unit_id = id
    WHERE state_name IS NOT NULL
    GROUP BY ALL
) AS g
