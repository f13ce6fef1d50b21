WITH merged_leads AS (${merge_lead_exports}), merged_opportunities AS (${merged_opportunities}),
activity_records AS (SELECT * FROM (${newest_export_lines}) WHERE object_name = 'Activity'),
merged_activities AS (
    SELECT activity_ts FROM activities ANTI JOIN activity_records ON record_id = activity_id
    UNION ALL
    SELECT activity_ts FROM activity_records WHERE NOT is_deleted
)
SELECT * FROM (
    WITH leads AS (FROM merged_leads), activities AS (FROM merged_activities),
        opportunities AS (FROM merged_opportunities),
        days AS (SELECT d::DATE AS d
            FROM generate_series(DATE '2025-12-01', DATE '2026-01-14', INTERVAL 1 DAY) AS days(d))
    ${control_totals_of_days}
)
