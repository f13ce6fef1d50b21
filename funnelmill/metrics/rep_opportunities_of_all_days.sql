SELECT close_date::DATE AS metric_date, coalesce(r.rep_id, -1) AS rep_id,
    if(r.rep_id IS NULL, 'Unassigned', r.rep_name) AS rep_name,
    count(*) AS opps_created, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS pipeline_created,
    count(*) FILTER (stage_name ILIKE '%won%') AS opps_won,
    coalesce(sum(amount) FILTER (stage_name ILIKE '%won%'), 0)::DECIMAL(24, 2) AS revenue_won
FROM opportunities LEFT JOIN leads AS l USING (lead_id) LEFT JOIN reps AS r ON r.rep_id = l.rep_id AND r.rep_id <> -1
WHERE close_date IS NOT NULL
GROUP BY 1, 2, 3
