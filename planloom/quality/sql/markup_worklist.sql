SELECT discipline_code, row_number() OVER (ORDER BY discipline_code DESC NULLS FIRST) AS fetch_order
FROM unmarked_links
WHERE selection_year > '2021' AND NOT was_approved
GROUP BY discipline_code
