WITH instants AS (
    SELECT unnest(generate_series(DATE '2025-06-30', DATE '2026-01-05', INTERVAL 7 DAY))::DATE AS monday
), states AS (
    SELECT DISTINCT ON (monday, opp_id) monday, opp_id, coalesce(amount, 0) AS worth,
        CASE WHEN stage_name ILIKE '%won%' THEN 'won' WHEN stage_name ILIKE '%lost%' THEN 'lost'
            ELSE 'open' END AS state
    FROM instants JOIN opportunities ON loaded_at < monday
    ORDER BY loaded_at DESC, amount DESC NULLS LAST, close_date DESC NULLS LAST, stage_name DESC NULLS LAST
)
SELECT w.monday AS week_start,
    sum(if(s.state = 'open', s.worth, 0))::DECIMAL(24, 2) AS opening_amount,
    sum(if(s.state IS NULL, coalesce(e.worth, 0), 0))::DECIMAL(24, 2) AS new_amount,
    sum(if(s.state <> 'open' AND e.state = 'open', e.worth, 0))::DECIMAL(24, 2) AS reopened_amount,
    sum(if(s.state = 'open', e.worth - s.worth, 0))::DECIMAL(24, 2) AS resized_amount,
    sum(if(coalesce(s.state, 'open') = 'open' AND e.state = 'won', e.worth, 0))::DECIMAL(24, 2) AS won_amount,
    sum(if(coalesce(s.state, 'open') = 'open' AND e.state = 'lost', e.worth, 0))::DECIMAL(24, 2) AS lost_amount,
    sum(if(e.state = 'open', e.worth, 0))::DECIMAL(24, 2) AS closing_amount
FROM instants AS w
LEFT JOIN states AS e ON e.monday = w.monday + 7
LEFT JOIN states AS s ON s.monday = w.monday AND s.opp_id = e.opp_id
WHERE w.monday <= '2025-12-29'
GROUP BY w.monday
