-- Each step of the recursion holds all rows stored after that many nights.
WITH RECURSIVE fetched AS (
    SELECT *, dense_rank() OVER (ORDER BY run_date) AS night FROM fetched_unit_rows
), staged AS (
    SELECT
        0::BIGINT AS night, NULL::BIGINT AS response_id, NULL::INT AS unit_pos, NULL::INT AS pos, *
    FROM (SELECT * FROM stored_unit_contents UNION ALL SELECT NULL, NULL)
    UNION ALL (
        SELECT night + 1, response_id, unit_pos, pos, fak_id, content
        FROM staged
        WHERE night < (SELECT max(night) FROM fetched)
        UNION ALL
        SELECT f.night, response_id, unit_pos, f.pos, f.fak_id, f.content
        FROM (SELECT * FROM fetched ANTI JOIN staged USING (fak_id, content)) AS head
        JOIN fetched AS f USING (response_id, unit_pos)
        WHERE head.pos = 1 AND head.night = (SELECT max(night) + 1 FROM staged)
    )
)
SELECT response_id, unit_pos, pos, fak_id, fak_title, wp_list, wp_id, update_ts
FROM fetched SEMI JOIN staged USING (response_id, unit_pos, pos)
