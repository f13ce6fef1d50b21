WITH followed AS (
    SELECT coalesce(lead_source, 'Unknown') AS lead_source, reached IS NOT NULL AS converts,
        greatest(coalesce(reached, DATE '2025-12-31') - created_at::DATE, 0)::INT AS age
    FROM (
        SELECT *, (SELECT min(close_date)::DATE FROM opportunities
                   WHERE lead_id = l.lead_id AND close_date < '2026-01-01') AS reached
        FROM leads AS l
    )
    WHERE created_at < '2026-01-01'
), steps AS (
    SELECT lead_source, age AS age_days,
        (SELECT count(*) FROM followed WHERE lead_source = f.lead_source AND age >= f.age) AS at_risk,
        count(*) AS conversions
    FROM followed AS f
    WHERE converts
    GROUP BY lead_source, age
)
SELECT *, product(1 - conversions / at_risk) OVER (PARTITION BY lead_source ORDER BY age_days) AS unconverted_share
FROM steps
