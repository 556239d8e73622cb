-- Running counts over single observations, read off at the end of each interval of each grain.
WITH running AS (
    SELECT
        update_ts,
        count(*) OVER so_far AS total,
        count(*) FILTER (description <> '') OVER so_far AS filled,
        count(*) FILTER (status = 'AC') OVER so_far AS approved
    FROM (SELECT DISTINCT wp_id, status, description, update_ts FROM listed_disciplines)
    WHERE wp_id IS NOT NULL AND status IS NOT NULL
    WINDOW so_far AS (ORDER BY update_ts)
)
SELECT
    grain,
    time_interval,
    max(total) AS running_total,
    max(filled) AS running_filled,
    max(approved) AS running_approved
FROM (
    SELECT
        *,
        unnest(['Минута', 'Час', 'День', 'Неделя']) AS grain,
        unnest([
            strftime(update_ts, '%Y-%m-%d %H:%M'),
            strftime(update_ts, '%Y-%m-%d %H'),
            strftime(update_ts, '%Y-%m-%d'),
            strftime(update_ts, '%G-%V')
        ]) AS time_interval
    FROM running
)
GROUP BY ALL
