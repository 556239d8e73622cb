SELECT DISTINCT * REPLACE (
    coalesce(
        MAP {'bachelor': 'бакалавриат', 'master': 'магистратура'}[qualification], qualification
    ) AS qualification
)
FROM dds_up
