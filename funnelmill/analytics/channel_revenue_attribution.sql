WITH credits AS (
    SELECT close_date, amount, 1 / count(*) OVER (PARTITION BY deal) AS fraction,
        if(interaction_ts IS NULL, 'Unattributed', coalesce(channel, 'Unknown')) AS channel
    FROM (
        SELECT *, row_number() OVER () AS deal FROM opportunities
        WHERE close_date IS NOT NULL AND amount > 0 AND stage_name ILIKE '%won%'
    ) AS o LEFT JOIN interactions AS i
        ON i.lead_id = o.lead_id AND interaction_ts::DATE >= close_date::DATE - 89
            AND interaction_ts::DATE <= close_date::DATE
)
SELECT date_trunc('month', close_date)::DATE AS month_start, channel,
    sum(fraction) AS deal_credit, sum(fraction * amount) AS revenue_credit
FROM credits
GROUP BY 1, 2
