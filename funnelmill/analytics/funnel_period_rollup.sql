SELECT grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), d))::DATE AS period_start,
    count(*) FILTER (table_name = 'leads') AS leads_created,
    count(*) FILTER (table_name = 'activities') AS touches,
    count(DISTINCT lead_id) FILTER (table_name = 'activities') AS leads_touched,
    count(*) FILTER (table_name = 'opportunities') AS opps_created,
    count(*) FILTER (won) AS opps_won, count(*) FILTER (lost) AS opps_lost,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue_won,
    opps_created / nullif(leads_created, 0) AS lead_to_opp_ratio,
    opps_won / nullif(opps_won + opps_lost, 0) AS win_rate
FROM (${funnel_events}), unnest(['week', 'month', 'quarter', 'all']) AS grains(grain)
GROUP BY 1, 2
