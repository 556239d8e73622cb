SELECT * EXCLUDE (recency) FROM listed_disciplines
