WITH latest AS (
    SELECT fak_id AS id, fak_title AS unit_title
    FROM su_wp
    QUALIFY row_number() OVER (PARTITION BY fak_id ORDER BY update_ts DESC, fak_title DESC) = 1
)
SELECT
    *,
    (SELECT min(faculty_id) FROM faculties WHERE faculty_name = unit_title) AS faculty_id,
    IF(id IN (SELECT id FROM stored_units), 'updated', 'inserted') AS action
FROM latest
UNION ALL
SELECT *, 'kept' FROM stored_units ANTI JOIN latest USING (id)
