SELECT lead_source, industry, count(*) AS lead_count, count(*) FILTER (touched) AS engaged,
    count(*) FILTER (dealt) AS with_opp, coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue_won,
    with_opp / lead_count AS opp_rate
FROM (
    SELECT coalesce(lead_source, 'Unknown') AS lead_source, coalesce(industry, 'Unknown') AS industry,
        EXISTS (FROM activities WHERE lead_id = l.lead_id AND activity_ts IS NOT NULL) AS touched,
        EXISTS (FROM opportunities WHERE lead_id = l.lead_id) AS dealt,
        (SELECT sum(amount) FROM opportunities WHERE lead_id = l.lead_id AND stage_name ILIKE '%won%') AS revenue
    FROM leads AS l LEFT JOIN accounts USING (account_id)
)
GROUP BY CUBE (lead_source, industry)
HAVING count(*) > 0
