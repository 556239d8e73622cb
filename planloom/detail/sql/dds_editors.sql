WITH latest AS (
    SELECT editor_id AS id, username, first_name, last_name, email, isu_number
    FROM listed_editors
    WHERE editor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY editor_id
        ORDER BY
            update_ts DESC, username DESC, first_name DESC, last_name DESC, email DESC,
            isu_number DESC
    ) = 1
)
SELECT *, IF(id IN (SELECT id FROM stored_editors), 'updated', 'inserted') AS action FROM latest
UNION ALL
SELECT *, 'kept' FROM stored_editors ANTI JOIN latest USING (id)
