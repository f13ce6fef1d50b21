WITH daily AS (
    SELECT d AS happened, count(*) FILTER (table_name = 'leads') AS leads,
        count(*) FILTER (table_name = 'opportunities') AS opps, sum(revenue) AS revenue
    FROM (${funnel_events})
    GROUP BY d
)
SELECT d AS metric_date,
    coalesce(sum(leads) FILTER (d - happened < 7), 0)::BIGINT AS leads_7d,
    coalesce(sum(leads) FILTER (d - happened < 28), 0)::BIGINT AS leads_28d,
    coalesce(sum(opps) FILTER (d - happened < 28), 0)::BIGINT AS opps_28d,
    coalesce(sum(revenue) FILTER (d - happened < 28), 0)::DECIMAL(24, 2) AS revenue_28d,
    coalesce(sum(revenue) FILTER (happened >= date_trunc('month', d)), 0)::DECIMAL(24, 2) AS revenue_mtd,
    coalesce(sum(revenue) FILTER (happened >= date_trunc('quarter', d)), 0)::DECIMAL(24, 2) AS revenue_qtd,
    opps_28d / nullif(leads_28d, 0) AS conversion_28d,
    leads_7d / nullif(sum(leads) FILTER (d - happened BETWEEN 7 AND 13), 0) - 1 AS leads_week_change
FROM (${half_year_days}) LEFT JOIN daily ON happened <= d
GROUP BY d
