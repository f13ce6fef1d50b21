-- Every rep's efficiency on each day in `days`, one subquery per figure.
WITH credits AS (
    SELECT rep_id, close_date::DATE AS closed_on, amount, stage_name FROM opportunities JOIN leads USING (lead_id)
), figures AS (
    SELECT d, r.rep_id,
        (SELECT count(*) FROM activities WHERE rep_id = r.rep_id AND activity_ts::DATE = d) AS touches,
        (SELECT count(*) FROM leads WHERE rep_id = r.rep_id AND created_at::DATE = d) AS leads_created,
        (SELECT count(*) FROM credits WHERE rep_id = r.rep_id AND closed_on = d) AS opps,
        (SELECT sum(amount) FROM credits WHERE rep_id = r.rep_id AND closed_on = d) AS amount,
        (SELECT sum(amount) FROM credits
         WHERE rep_id = r.rep_id AND closed_on = d AND contains(lower(stage_name), 'won')) AS revenue
    FROM reps AS r, days
)
SELECT d AS metric_date, rep_id, touches::INT AS touches, leads_created::INT AS leads_created,
    opps::INT AS opps_created,
    coalesce(amount, 0)::DECIMAL(14, 2) AS pipeline_created, coalesce(revenue, 0)::DECIMAL(14, 2) AS revenue_won,
    (touches * 100000 // nullif(opps, 0) * 0.00001)::DECIMAL(12, 4) AS touches_per_opp
FROM figures
