WITH in_plans AS (
    SELECT plan_id, wp_id, role, topic_id FROM current_disciplines JOIN listed_topics USING (wp_id)
)
SELECT n.plan_id, n.wp_id, n.topic_id, count(t.wp_id) AS n_teachers, min(t.wp_id) AS suggested_wp_id
FROM in_plans AS n
ANTI JOIN in_plans AS o
    ON o.role = 'teaches' AND o.plan_id = n.plan_id AND o.topic_id = n.topic_id
        AND o.wp_id <> n.wp_id
LEFT JOIN listed_topics AS t
    ON t.role = 'teaches' AND t.topic_id = n.topic_id AND t.wp_id <> n.wp_id
WHERE n.role = 'needs'
GROUP BY ALL
