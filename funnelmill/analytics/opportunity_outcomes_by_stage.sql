SELECT stage_name, coalesce(stage_name ILIKE '%won%', false) AS is_won,
    coalesce(stage_name ILIKE '%lost%', false) AS is_lost,
    count(*) AS opps, count(DISTINCT lead_id) AS distinct_leads, count(*) - count(close_date) AS undated_opps,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_amount
FROM opportunities
GROUP BY stage_name
