SELECT *, (rank() OVER (PARTITION BY month_start, team ORDER BY revenue_won DESC))::INT AS revenue_rank,
    revenue_won::DOUBLE / nullif(sum(revenue_won) OVER (PARTITION BY month_start, team), 0) AS team_share
FROM (
    SELECT date_trunc('month', close_date)::DATE AS month_start, rep_id, rep_name, team,
        count(*) AS deals_won, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS revenue_won
    FROM opportunities JOIN leads USING (lead_id) JOIN reps USING (rep_id)
    WHERE close_date IS NOT NULL AND stage_name ILIKE '%won%'
    GROUP BY 1, 2, 3, 4
)
QUALIFY revenue_rank <= 10
