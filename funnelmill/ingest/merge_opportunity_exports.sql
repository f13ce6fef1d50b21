WITH both_tables AS (
    SELECT false AS merged, amount, close_date, stage_name FROM opportunities
    UNION ALL
    SELECT true, amount, close_date, stage_name FROM (${merged_opportunities})
)
SELECT close_date::DATE AS metric_date,
    count(*) FILTER (NOT merged) AS opps_before, count(*) FILTER (merged) AS opps_after,
    coalesce(sum(amount) FILTER (NOT merged), 0)::DECIMAL(24, 2) AS amount_before,
    coalesce(sum(amount) FILTER (merged), 0)::DECIMAL(24, 2) AS amount_after,
    coalesce(sum(amount) FILTER (NOT merged AND stage_name ILIKE '%won%'), 0)::DECIMAL(24, 2) AS revenue_before,
    coalesce(sum(amount) FILTER (merged AND stage_name ILIKE '%won%'), 0)::DECIMAL(24, 2) AS revenue_after
FROM both_tables
WHERE close_date IS NOT NULL
GROUP BY 1
HAVING opps_before <> opps_after OR amount_before <> amount_after OR revenue_before <> revenue_after
