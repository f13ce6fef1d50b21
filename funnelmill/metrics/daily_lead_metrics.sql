SELECT d AS metric_date,
    (count(*) FILTER (table_name = 'leads'))::INT AS new_leads,
    (count(*) FILTER (status = 'qualified'))::INT AS qualified_leads,
    (count(*) FILTER (status = 'disqualified'))::INT AS disqualified_leads,
    (count(*) FILTER (table_name = 'activities'))::INT AS meetings_scheduled,
    (count(*) FILTER (table_name = 'opportunities'))::INT AS opportunities_created,
    (count(*) FILTER (won))::INT AS deals_won, (count(*) FILTER (lost))::INT AS deals_lost,
    coalesce(sum(revenue), 0)::DECIMAL(12, 2) AS revenue_won
FROM (${funnel_events})
WHERE table_name <> 'activities' OR activity_type = 'meeting'
GROUP BY d
