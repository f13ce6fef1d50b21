SELECT opp_id, o.lead_id, close_date, coalesce(stage_name ILIKE '%won%', false) AS is_won,
    count(activity_ts) AS touches, count(*) FILTER (lower(activity_type) = 'meeting') AS meetings,
    count(DISTINCT activity_ts::DATE) AS active_days, max(activity_ts) AS last_touch_at
FROM (SELECT *, row_number() OVER () AS deal FROM opportunities WHERE close_date IS NOT NULL) AS o
    LEFT JOIN activities AS a
        ON a.lead_id = o.lead_id AND activity_ts::DATE >= close_date::DATE - 29
            AND activity_ts::DATE <= close_date::DATE
GROUP BY deal, 1, 2, 3, 4
