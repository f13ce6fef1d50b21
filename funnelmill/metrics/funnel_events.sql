-- The dated rows of leads, activities and opportunities in one list.
SELECT * FROM (
    SELECT 'leads' AS table_name, created_at::DATE AS d, lead_id, loaded_at, lower(status) AS status FROM leads
    UNION ALL BY NAME
    SELECT 'activities' AS table_name, activity_ts::DATE AS d, lead_id, loaded_at, lower(activity_type) AS activity_type
    FROM activities
    UNION ALL BY NAME
    SELECT 'opportunities' AS table_name, close_date::DATE AS d, lead_id, loaded_at,
        stage_name ILIKE '%won%' AS won, stage_name ILIKE '%lost%' AS lost, if(won, amount, NULL) AS revenue
    FROM opportunities
)
WHERE d IS NOT NULL
