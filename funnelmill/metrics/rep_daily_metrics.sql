SELECT metric_date, rep_id,
    coalesce(calls, 0)::INT AS calls_made, coalesce(emails, 0)::INT AS emails_sent,
    coalesce(meetings, 0)::INT AS meetings_held, coalesce(opps_created, 0)::INT AS opps_created,
    coalesce(opps_won, 0)::INT AS deals_won, coalesce(revenue_won, 0)::DECIMAL(12, 2) AS revenue_won
FROM (${rep_activity_of_all_days}) FULL JOIN (${rep_opportunities_of_all_days}) USING (metric_date, rep_id)
