WITH last_touches AS (
    SELECT close_date, amount, activity_ts, rep_id
    FROM (
        SELECT *, row_number() OVER () AS deal FROM opportunities WHERE close_date IS NOT NULL
            AND stage_name ILIKE '%won%'
    ) AS o LEFT JOIN activities AS a ON a.lead_id = o.lead_id AND activity_ts::DATE <= close_date::DATE
    QUALIFY row_number() OVER (PARTITION BY deal ORDER BY activity_ts DESC, rep_id NULLS LAST) = 1
)
SELECT date_trunc('month', close_date)::DATE AS month_start, coalesce(reps.rep_id, -1) AS rep_id,
    count(*) AS deals_won, count(*) - count(activity_ts) AS untouched_deals,
    coalesce(sum(amount), 0)::DECIMAL(24, 2) AS revenue_won
FROM last_touches LEFT JOIN reps ON reps.rep_id = last_touches.rep_id
GROUP BY 1, 2
