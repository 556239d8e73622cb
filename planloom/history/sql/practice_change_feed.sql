WITH snapshots AS (
    SELECT id, run_date, next_night, to_json(s) AS fields FROM practice_snapshots AS s
)
SELECT
    coalesce(b.run_date, a.next_night) AS run_date,
    coalesce(b.id, a.id) AS id,
    IF(a.id IS NULL, 'insert', IF(b.id IS NULL, 'delete', 'update')) AS change_type,
    IF(change_type = 'update', array_to_string(list_sort([
        f FOR f IN json_keys(a.fields)
        IF f NOT IN ('run_date', 'next_night')
            AND (a.fields ->> f) IS DISTINCT FROM (b.fields ->> f)
    ]), ','), NULL) AS changed_fields
FROM (SELECT * FROM snapshots WHERE next_night IS NOT NULL) AS a
FULL JOIN snapshots AS b ON a.id = b.id AND a.next_night = b.run_date
WHERE changed_fields IS DISTINCT FROM ''
