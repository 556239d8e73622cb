SELECT wp_id, any_entry.up_id
FROM listed_disciplines
JOIN listed_entries AS partner USING (plan_id, recency, pos)
JOIN listed_entries AS any_entry USING (plan_id)
WHERE wp_id IS NOT NULL AND partner.up_text IS NOT NULL
