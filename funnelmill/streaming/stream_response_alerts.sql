SELECT DISTINCT lead_id, created_at, created_at + INTERVAL 24 HOUR AS due_at
FROM leads AS l
WHERE lead_id IS NOT NULL AND loaded_at <= created_at + INTERVAL 72 HOUR
    AND NOT EXISTS (
        FROM activities AS a
        WHERE a.lead_id = l.lead_id AND activity_ts BETWEEN created_at AND created_at + INTERVAL 24 HOUR
            AND a.loaded_at <= created_at + INTERVAL 72 HOUR
    )
