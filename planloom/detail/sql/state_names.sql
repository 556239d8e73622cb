-- The listed status codes and their names. Any other status is in work.
SELECT * FROM (
    VALUES ('AC', 'одобрено'), ('AR', 'архив'), ('EX', 'на экспертизе'), ('RE', 'на доработке')
) AS t (status, label)
