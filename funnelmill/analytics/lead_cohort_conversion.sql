WITH members AS (
    SELECT lead_id, cohort_week, week_number::INT AS week_number, cohort_week + 7 * (week_number::INT + 1) AS cutoff
    FROM (SELECT lead_id, date_trunc('week', min(created_at))::DATE AS cohort_week FROM leads GROUP BY lead_id),
        generate_series(0, 12) AS weeks(week_number)
    WHERE lead_id IS NOT NULL AND cohort_week IS NOT NULL
), counted AS (
    SELECT cohort_week, week_number, count(*) AS cohort_size,
        count(*) FILTER (EXISTS (FROM activities WHERE lead_id = m.lead_id AND activity_ts < cutoff)) AS touched_leads,
        count(*) FILTER (EXISTS (FROM opportunities WHERE lead_id = m.lead_id AND close_date < cutoff)) AS opp_leads,
        count(*) FILTER (
            EXISTS (FROM opportunities WHERE lead_id = m.lead_id AND close_date < cutoff AND stage_name ILIKE '%won%')
        ) AS won_leads
    FROM members AS m
    GROUP BY cohort_week, week_number
)
SELECT *, opp_leads / cohort_size AS opp_rate FROM counted
