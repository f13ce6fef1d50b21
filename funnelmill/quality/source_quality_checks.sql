WITH lead_checks AS (
    SELECT 'leads' AS table_name, count(*) AS total_rows,
        count(*) FILTER (lead_id IS NULL) AS null_id,
        count(*) FILTER (created_at IS NULL) AS null_time,
        count(*) FILTER (created_at > loaded_at) AS future_time,
        count(*) FILTER (NOT EXISTS (FROM reps WHERE rep_id = l.rep_id)) AS no_rep
    FROM leads AS l
), activity_checks AS (
    SELECT 'activities' AS table_name, count(*) AS total_rows,
        count(*) FILTER (activity_ts IS NULL) AS null_time,
        count(*) FILTER (NOT EXISTS (FROM leads WHERE lead_id = a.lead_id)) AS no_lead,
        count(*) FILTER (NOT EXISTS (FROM reps WHERE rep_id = a.rep_id)) AS no_rep,
        count(*) FILTER (activity_ts < (SELECT min(created_at) FROM leads WHERE lead_id = a.lead_id)) AS before_lead,
        count(*) FILTER (coalesce(activity_type, '') NOT IN ('Call', 'Email', 'Meeting', 'Task', 'Demo')) AS odd_type
    FROM activities AS a
), opportunity_checks AS (
    SELECT 'opportunities' AS table_name, count(*) AS total_rows,
        count(*) FILTER (close_date IS NULL) AS null_time,
        count(*) FILTER (NOT EXISTS (FROM leads WHERE lead_id = o.lead_id)) AS no_lead,
        count(*) FILTER (amount IS NULL) AS null_amount,
        count(*) FILTER (amount < 0) AS negative_amount,
        count(*) FILTER (stage_name ILIKE '%won%' AND stage_name ILIKE '%lost%') AS won_and_lost,
        count(*) FILTER (replace(status, ' ', '') <> '') AS status_filled
    FROM opportunities AS o
)
SELECT table_name, check_name, failed_rows, total_rows, failed_rows = 0 AS passed
FROM (
    UNPIVOT (FROM lead_checks UNION ALL BY NAME FROM activity_checks UNION ALL BY NAME FROM opportunity_checks)
    ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failed_rows
)
