WITH source_rows AS (
    SELECT 'leads' AS table_name, lead_id AS id, to_json(t) AS content FROM leads AS t
    UNION ALL SELECT 'opportunities', opp_id, to_json(t) FROM opportunities AS t
    UNION ALL SELECT 'activities', activity_id, to_json(t) FROM activities AS t
    UNION ALL SELECT 'interactions', interaction_id, to_json(t) FROM interactions AS t
    UNION ALL SELECT 'reps', rep_id, to_json(t) FROM reps AS t
    UNION ALL SELECT 'accounts', account_id, to_json(t) FROM accounts AS t
)
SELECT table_name, count(content) AS row_count, count(content) - count(id) AS null_ids,
    count(DISTINCT id) AS distinct_ids,
    min(id) AS min_id, max(id) AS max_id, count(DISTINCT content) AS distinct_rows
FROM unnest(['leads', 'opportunities', 'activities', 'interactions', 'reps', 'accounts']) AS names(table_name)
    LEFT JOIN source_rows USING (table_name)
GROUP BY table_name
