-- The plans of 2023 by their latest details, once for each level.
SELECT DISTINCT id, ap_isu_id, on_check, laboriousness, qualification
FROM listed_intakes
WHERE recency = 1 AND year = 2023
