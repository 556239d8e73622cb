SELECT
    IF(
        laboriousness = MAP {'бакалавриат': 240, 'магистратура': 120}[qualification],
        'Корректно',
        'Некорректно'
    ) AS laboriousness_status,
    count(*) AS n_plans
FROM mart_up_lab
WHERE year = 2023
GROUP BY ALL
