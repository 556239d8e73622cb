SELECT count(DISTINCT discipline_code) AS n_disciplines
FROM unmarked_links
WHERE selection_year = '2022'
