SELECT activity_ts::DATE AS metric_date, coalesce(r.rep_id, -1) AS rep_id,
    if(r.rep_id IS NULL, 'Unassigned', r.rep_name) AS rep_name,
    count(*) FILTER (lower(activity_type) = 'call') AS calls,
    count(*) FILTER (lower(activity_type) = 'email') AS emails,
    count(*) FILTER (lower(activity_type) = 'meeting') AS meetings,
    count(*) AS total_activities
FROM activities AS a LEFT JOIN reps AS r ON r.rep_id = a.rep_id AND r.rep_id <> -1
WHERE activity_ts IS NOT NULL
GROUP BY 1, 2, 3
