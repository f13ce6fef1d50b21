WITH filed AS (SELECT DISTINCT account_id, lead_id FROM leads WHERE lead_id IS NOT NULL)
SELECT account_id, account_name,
    (SELECT count(*) FROM filed WHERE account_id = a.account_id) AS lead_count,
    (SELECT count(*) FROM filed JOIN activities USING (lead_id) WHERE account_id = a.account_id) AS touches,
    (SELECT max(activity_ts) FROM filed JOIN activities USING (lead_id) WHERE account_id = a.account_id)
        AS last_touch_at,
    (SELECT count(*) FROM opportunities WHERE account_id = a.account_id) AS opps,
    (SELECT coalesce(sum(amount), 0) FROM opportunities
     WHERE account_id = a.account_id AND stage_name ILIKE '%won%')::DECIMAL(24, 2) AS revenue_won,
    (SELECT coalesce(sum(amount), 0) FROM opportunities
     WHERE account_id = a.account_id AND NOT regexp_matches(coalesce(stage_name, ''), '(?i)won|lost'))::DECIMAL(24, 2)
        AS open_amount
FROM accounts AS a
