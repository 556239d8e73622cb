-- The disciplines that any load of a unit lists.
SELECT DISTINCT fak_id AS unit_id, wp_id FROM parsed_units WHERE wp_id IS NOT NULL
