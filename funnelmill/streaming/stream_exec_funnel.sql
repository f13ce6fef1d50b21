SELECT d AS metric_date,
    count(*) FILTER (table_name = 'leads') AS leads_created, count(*) FILTER (table_name IS NULL) AS leads_engaged,
    count(*) FILTER (table_name = 'opportunities') AS opps_created,
    count(*) FILTER (won) AS opps_won, count(*) FILTER (lost) AS opps_lost,
    coalesce(sum(revenue), 0)::DECIMAL(24, 2) AS revenue_won
FROM (
    SELECT * FROM (${funnel_events}) WHERE table_name <> 'activities'
    UNION ALL BY NAME
    SELECT first_touch_at::DATE AS d FROM (${lead_stage_detail}) WHERE touches > 0
)
GROUP BY d
