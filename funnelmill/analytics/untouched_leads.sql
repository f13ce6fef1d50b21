SELECT lead_id, created_at, (DATE '2025-12-11' - created_at::DATE)::INT AS age_days,
    count(*) AS interaction_count, max(interaction_ts) AS last_interaction_at
FROM (SELECT lead_id, min(created_at) AS created_at FROM leads GROUP BY lead_id) AS l JOIN interactions USING (lead_id)
WHERE created_at < '2025-12-12' AND interaction_ts < '2025-12-12'
    AND NOT EXISTS (FROM activities WHERE lead_id = l.lead_id AND activity_ts < '2025-12-12')
GROUP BY lead_id, created_at
