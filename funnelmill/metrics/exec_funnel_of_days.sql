-- The executive funnel of each day in `days`, one subquery per figure.
WITH first_touch AS (
    SELECT lead_id, min(activity_ts) AS touched_at FROM activities GROUP BY lead_id
), deals AS (
    SELECT *, close_date::DATE AS closed_on FROM opportunities
), figures AS (
    SELECT d,
        (SELECT count(*) FROM leads WHERE created_at::DATE = d) AS leads_created,
        (SELECT count(*) FROM first_touch SEMI JOIN leads USING (lead_id) WHERE touched_at::DATE = d) AS leads_engaged,
        (SELECT {'all': count(*), 'amount': sum(amount),
                 'won': count(*) FILTER (contains(lower(stage_name), 'won')),
                 'lost': count(*) FILTER (contains(lower(stage_name), 'lost')),
                 'revenue': sum(amount) FILTER (contains(lower(stage_name), 'won'))}
         FROM deals WHERE closed_on = d) AS opps,
        (SELECT {'micros': sum(epoch_us(touched_at) - epoch_us(created_at)), 'per': count(*) * 86400000000}
         FROM leads JOIN first_touch USING (lead_id) WHERE created_at::DATE = d AND touched_at IS NOT NULL) AS touch,
        (SELECT {'micros': sum(epoch_us(close_date) - epoch_us(created_at)), 'per': count(*) * 86400000000}
         FROM deals JOIN leads USING (lead_id) WHERE closed_on = d AND created_at IS NOT NULL) AS deal
    FROM days
)
SELECT d AS metric_date, leads_created::INT AS leads_created, leads_engaged::INT AS leads_engaged,
    opps.all::INT AS opps_created, opps.won::INT AS opps_won, opps.lost::INT AS opps_lost,
    coalesce(opps.amount, 0)::DECIMAL(14, 2) AS pipeline_created,
    coalesce(opps.revenue, 0)::DECIMAL(14, 2) AS revenue_won,
    -- Cutting off after the fifth decimal leaves the rounding to four unchanged.
    (opps.all * 100000 // nullif(leads_created, 0) * 0.00001)::DECIMAL(9, 4) AS lead_to_opp_conv_pct,
    ((touch.micros * 100000 // nullif(touch.per, 0))::BIGINT * 0.00001)::DECIMAL(12, 4) AS avg_days_to_first_touch,
    ((deal.micros * 100000 // nullif(deal.per, 0))::BIGINT * 0.00001)::DECIMAL(12, 4) AS avg_days_lead_to_opp
FROM figures
