WITH records AS (SELECT * FROM (${newest_export_lines}) WHERE object_name = 'Opportunity')
SELECT opportunities.lead_id, amount, close_date, stage_name FROM opportunities ANTI JOIN records ON record_id = opp_id
UNION ALL
SELECT lead_id,
    try_cast(regexp_extract(body ->> 'Amount', '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(14, 2)),
    try_cast(regexp_extract(body ->> 'CloseDate', '^\d{4}-\d\d-\d\d$') AS TIMESTAMP),
    body ->> 'StageName'
FROM records
WHERE NOT is_deleted
