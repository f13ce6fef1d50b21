SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT content) AS versions,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT 'leads' AS table_name, lead_id AS record_id, loaded_at,
        json_array(rep_id, created_at, lead_source, status, account_id, email, phone) AS content
    FROM leads
    UNION ALL
    SELECT 'activities', activity_id, loaded_at, json_array(lead_id, rep_id, activity_ts, activity_type, notes)
    FROM activities
    UNION ALL
    SELECT 'opportunities', opp_id, loaded_at,
        json_array(lead_id, amount, close_date, stage, stage_name, status, account_id)
    FROM opportunities
    UNION ALL
    SELECT 'interactions', interaction_id, loaded_at, json_array(lead_id, interaction_ts, channel) FROM interactions
)
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id
HAVING count(*) > 1
