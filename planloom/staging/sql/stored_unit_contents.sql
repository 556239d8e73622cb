-- The readable unit rows in the same spelling.
SELECT DISTINCT fak_id, json_normalize(wp)::TEXT AS content FROM parsed_units WHERE wp IS NOT NULL
