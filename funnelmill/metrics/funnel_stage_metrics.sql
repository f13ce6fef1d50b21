WITH days AS (${half_year_days}), milestones AS (
    SELECT created_at::DATE AS created,
        (SELECT min(activity_ts)::DATE FROM activities WHERE lead_id = l.lead_id) AS touched,
        (SELECT min(close_date)::DATE FROM opportunities WHERE lead_id = l.lead_id) AS first_opp
    FROM leads AS l
), standings AS (
    SELECT d,
        CASE WHEN touched <= d AND first_opp <= d THEN 2 WHEN touched <= d THEN 1 ELSE 0 END AS today,
        CASE WHEN created = d THEN NULL
            WHEN touched < d AND first_opp < d THEN 2 WHEN touched < d THEN 1 ELSE 0 END AS yesterday,
        count(*) AS leads
    FROM days JOIN milestones ON created <= d
    GROUP BY ALL
)
SELECT d AS metric_date, stage_name,
    coalesce(sum(leads) FILTER (today = place), 0)::INT AS leads_in_stage,
    coalesce(sum(leads) FILTER (yesterday = place AND today > place), 0)::INT AS moved_forward,
    coalesce(sum(leads) FILTER (yesterday = place AND today < place), 0)::INT AS moved_backward,
    coalesce(sum(leads) FILTER (yesterday = place AND today <> place), 0)::INT AS exited_stage
FROM (VALUES ('Unengaged', 0), ('Engaged', 1), ('Converted to Opportunity', 2)) AS stages(stage_name, place),
    days LEFT JOIN standings USING (d)
GROUP BY d, stage_name
