SELECT opp_id, lead_id, amount, close_date, stage_name, loaded_at,
    count(*) OVER (PARTITION BY opp_id) AS row_count,
    (sum(revenue) OVER (PARTITION BY opp_id) - revenue)::DECIMAL(24, 2) AS excess_revenue
FROM (SELECT *, if(stage_name ILIKE '%won%', coalesce(amount, 0), 0) AS revenue FROM opportunities)
QUALIFY row_number() OVER (
    PARTITION BY opp_id
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, close_date DESC NULLS LAST, stage_name DESC NULLS LAST,
        lead_id DESC NULLS LAST
) = 1
