SELECT wp_id, up_id, min(update_ts) AS first_ts, max(update_ts) AS last_ts
FROM listed_disciplines JOIN listed_entries USING (plan_id, recency, update_ts)
WHERE wp_id IS NOT NULL AND up_id IS NOT NULL
GROUP BY ALL
