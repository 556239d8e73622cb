-- The disciplines with an empty list in their markup, with the intake years of their plans.
SELECT
    m.discipline_code,
    d.selection_year,
    EXISTS (SELECT 1 FROM listed_disciplines WHERE wp_id = m.id AND status = 'AC') AS was_approved
FROM wp_markup AS m
JOIN dds_wp_up_zip AS link ON link.wp_id = m.id
JOIN up_description AS d ON d.id = link.up_id
WHERE '[]' IN (m.prerequisites, m.outcomes)
