SELECT table_name, column_name, missing_id, count(*) AS row_count, min(loaded_at) AS first_loaded_at
FROM (
    SELECT 'activities', 'lead_id', lead_id, loaded_at FROM activities ANTI JOIN leads USING (lead_id)
    UNION ALL SELECT 'opportunities', 'lead_id', lead_id, loaded_at FROM opportunities ANTI JOIN leads USING (lead_id)
    UNION ALL SELECT 'interactions', 'lead_id', lead_id, loaded_at FROM interactions ANTI JOIN leads USING (lead_id)
    UNION ALL SELECT 'leads', 'rep_id', rep_id, loaded_at FROM leads ANTI JOIN reps USING (rep_id)
    UNION ALL SELECT 'activities', 'rep_id', rep_id, loaded_at FROM activities ANTI JOIN reps USING (rep_id)
    UNION ALL SELECT 'leads', 'account_id', account_id, loaded_at FROM leads ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'opportunities', 'account_id', account_id, loaded_at FROM opportunities ANTI JOIN accounts USING (account_id)
) AS orphans(table_name, column_name, missing_id, loaded_at)
WHERE missing_id IS NOT NULL
GROUP BY ALL
