WITH checked AS (${checked_export_lines}), stored AS (
    SELECT 'Lead' AS object_name, lead_id AS record_id FROM leads
    UNION ALL SELECT 'Opportunity', opp_id FROM opportunities
    UNION ALL SELECT 'Activity', activity_id FROM activities
    UNION ALL SELECT 'Interaction', interaction_id FROM interactions
    UNION ALL SELECT 'Rep', rep_id FROM reps
    UNION ALL SELECT 'Account', account_id FROM accounts
), records AS (
    SELECT object_name, record_id, is_deleted,
        EXISTS (FROM stored WHERE object_name = n.object_name AND record_id = n.record_id) AS known
    FROM (${newest_export_lines}) AS n
)
SELECT kind AS object_name,
    (SELECT count(*) FROM checked WHERE object_name = kind) AS lines,
    (SELECT count(reason) FROM checked WHERE object_name = kind) AS rejected,
    (SELECT count(*) - count(DISTINCT record_id) FROM checked WHERE object_name = kind AND reason IS NULL)
        AS superseded,
    (SELECT count(*) FROM records WHERE object_name = kind AND NOT is_deleted AND NOT known) AS inserted,
    (SELECT count(*) FROM records WHERE object_name = kind AND NOT is_deleted AND known) AS updated,
    (SELECT count(*) FROM records WHERE object_name = kind AND is_deleted AND known) AS deleted,
    (SELECT count(*) FROM records WHERE object_name = kind AND is_deleted AND NOT known) AS ignored,
    (SELECT count(*) FROM stored ANTI JOIN records USING (object_name, record_id) WHERE object_name = kind)
        + (SELECT count(*) FROM records WHERE object_name = kind AND NOT is_deleted) AS rows_after
FROM unnest(['Lead', 'Opportunity', 'Activity', 'Interaction', 'Rep', 'Account']) AS kinds(kind)
