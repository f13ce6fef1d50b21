SELECT DATE '2025-12-11' AS metric_date, coalesce(lead_stage, 'Unengaged') AS lead_stage,
    count(*)::INT AS leads_in_stage
FROM leads LEFT JOIN (${lead_stage_detail}) USING (lead_id)
GROUP BY 2
