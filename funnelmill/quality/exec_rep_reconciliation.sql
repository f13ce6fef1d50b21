SELECT close_date::DATE AS metric_date, count(*) AS exec_opps, sum(credits)::BIGINT AS rep_opps,
    count(*) FILTER (NOT has_lead) AS no_lead, count(*) FILTER (has_lead AND credits = 0) AS no_rep,
    sum(greatest(credits - 1, 0))::BIGINT AS extra,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS exec_revenue,
    coalesce(sum(revenue * credits), 0)::DECIMAL(24, 2) AS rep_revenue
FROM (
    SELECT close_date, if(stage_name ILIKE '%won%', amount, NULL) AS revenue,
        EXISTS (FROM leads WHERE lead_id = o.lead_id) AS has_lead,
        (SELECT count(*) FROM leads JOIN reps USING (rep_id) WHERE lead_id = o.lead_id) AS credits
    FROM opportunities AS o
)
WHERE close_date IS NOT NULL
GROUP BY 1
