-- What the four daily tables must add up to on each day in `days`, taken straight from the sources.
SELECT d AS metric_date,
    (SELECT count(*) FROM leads WHERE created_at::DATE = d) AS new_leads,
    (SELECT count(*) FROM activities WHERE activity_ts::DATE = d) AS total_activities,
    (SELECT coalesce(sum(amount), 0) FROM opportunities LEFT JOIN leads USING (lead_id)
     WHERE close_date::DATE = d AND stage_name ILIKE '%won%')::DECIMAL(24, 2) AS revenue_won,
    (SELECT count(*) FROM leads) AS leads_in_snapshot
FROM days
