SELECT record_id AS lead_id,
    (SELECT count(*) FROM (${checked_export_lines}) WHERE object_name = 'Lead' AND record_id = e.record_id)
        AS export_lines,
    (SELECT count(*) FROM leads WHERE lead_id = e.record_id) AS lead_rows,
    (SELECT count(*) FROM interactions WHERE lead_id = e.record_id) AS interaction_rows,
    (SELECT count(*) FROM lead_status_changes WHERE lead_id = e.record_id) AS status_rows,
    (SELECT count(*) FROM activities WHERE lead_id = e.record_id) AS activity_rows,
    (SELECT count(*) FROM opportunities WHERE lead_id = e.record_id) AS opportunity_rows
FROM (SELECT record_id FROM (${newest_export_lines}) WHERE object_name = 'Lead' AND is_deleted) AS e
