SELECT DISTINCT activity_id, lead_id, rep_id, activity_ts, activity_type
FROM activities
WHERE loaded_at <= activity_ts + INTERVAL 168 HOUR
