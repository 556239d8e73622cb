SELECT DISTINCT discipline_code
FROM unmarked_links
WHERE selection_year = '2022' AND NOT was_approved
