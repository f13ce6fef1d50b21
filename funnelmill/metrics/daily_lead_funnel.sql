WITH days AS (${quarter_days}), counted AS (
    SELECT d, lead_source, true AS is_lead, created_at::DATE = d AS is_new, lower(status) = 'qualified' AS is_qualified
    FROM days JOIN leads ON created_at::DATE <= d
    UNION ALL
    SELECT d, lead_source, false, false, false
    FROM days JOIN opportunities ON close_date::DATE = d LEFT JOIN leads USING (lead_id)
)
SELECT d AS metric_date, coalesce(lead_source, 'Unknown') AS lead_source,
    count(*) FILTER (is_lead) AS total_leads, count(*) FILTER (is_new) AS new_leads,
    count(*) FILTER (is_new AND is_qualified) AS sqls, count(*) FILTER (NOT is_lead) AS opps_created
FROM counted
GROUP BY 1, 2
