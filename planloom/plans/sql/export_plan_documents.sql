WITH staff AS (
    SELECT wp_id, list_sort(list(DISTINCT editor_id)) AS editors FROM dds_wp_editor GROUP BY ALL
)
SELECT
    up_id,
    count(*)::INT AS n_disciplines,
    list_unique(flatten(list(coalesce(editors, []))))::INT AS n_editors,
    to_json({
        'up_id': up_id,
        'disciplines': list({'id': wp_id, 'editors': coalesce(editors, [])} ORDER BY wp_id)
    })::TEXT AS document
FROM dds_wp_up_cross LEFT JOIN staff USING (wp_id)
GROUP BY up_id
