WITH records AS (SELECT * FROM (${newest_export_lines}) WHERE object_name = 'Lead')
SELECT leads.lead_id, leads.rep_id, leads.created_at, lead_source, status, false AS from_export
FROM leads ANTI JOIN records ON record_id = leads.lead_id
UNION ALL
SELECT record_id, rep_id, created_at, body ->> 'LeadSource', body ->> 'Status', true FROM records WHERE NOT is_deleted
