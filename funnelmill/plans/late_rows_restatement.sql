WITH all_leads AS (FROM leads), all_activities AS (FROM activities), all_opportunities AS (FROM opportunities),
reported AS (
    WITH leads AS (FROM all_leads WHERE loaded_at < '2025-12-12'),
        activities AS (FROM all_activities WHERE loaded_at < '2025-12-12'),
        opportunities AS (FROM all_opportunities WHERE loaded_at < '2025-12-12')
    ${headline_figures}
), restated AS (${headline_figures})
SELECT metric_date, metric_name,
    coalesce(reported.figure, 0)::DECIMAL(24, 2) AS old_value, coalesce(restated.figure, 0)::DECIMAL(24, 2) AS new_value
FROM reported FULL JOIN restated USING (metric_date, metric_name)
WHERE metric_date < '2025-12-12' AND old_value <> new_value
