SELECT created_at::DATE AS metric_date, 'leads_created' AS metric_name, count(*)::DECIMAL(24, 2) AS figure
FROM leads GROUP BY 1
UNION ALL
SELECT touched_on, 'leads_engaged', count(*)
FROM (SELECT min(activity_ts)::DATE AS touched_on FROM activities SEMI JOIN leads USING (lead_id) GROUP BY lead_id)
GROUP BY 1
UNION ALL
SELECT close_date::DATE, 'opps_created', count(*) FROM opportunities GROUP BY 1
UNION ALL
SELECT close_date::DATE, 'revenue_won', sum(amount) FROM opportunities WHERE stage_name ILIKE '%won%' GROUP BY 1
