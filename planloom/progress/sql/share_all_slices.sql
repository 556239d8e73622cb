WITH registered AS (
    SELECT * FROM dds_wp_up_cross JOIN up_description ON id = up_id
), members (slice_name, slice_value, wp_id) AS (
    SELECT 'unit', unit_id::TEXT, wp_id FROM unit_members
    UNION SELECT 'editor', editor_id::TEXT, wp_id FROM dds_wp_editor
    UNION SELECT 'faculty', faculty_name, wp_id FROM registered
    UNION SELECT 'year', selection_year, wp_id FROM registered
    UNION SELECT 'programme', edu_program_id || ':' || selection_year, wp_id FROM registered
    UNION SELECT 'all', NULL, id FROM wp_detail
    UNION
    SELECT 'level', qualification, wp_id
    FROM dds_wp_up_cross JOIN listed_intakes ON ap_isu_id = up_id
)
SELECT
    slice_name,
    slice_value,
    count(*) AS n_disciplines,
    avg(filled::INT) AS filled_share,
    avg(approved::INT) AS approved_share
FROM members JOIN observations USING (wp_id)
WHERE recency = 1 AND (slice_value IS NOT NULL OR slice_name = 'all')
GROUP BY ALL
