WITH current_leads AS (
    SELECT DISTINCT ON (lead_id) * FROM leads WHERE lead_id IS NOT NULL
    ORDER BY loaded_at DESC, rep_id DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST
), open_credits AS (
    SELECT rep_id, amount FROM (${latest_opportunity_versions}) JOIN current_leads USING (lead_id)
    WHERE NOT regexp_matches(coalesce(stage_name, ''), '(?i)won|lost')
)
SELECT rep_id, rep_name, left_on,
    (SELECT count(*) FROM current_leads
     WHERE rep_id = r.rep_id AND lower(coalesce(status, '')) NOT IN ('converted', 'disqualified')) AS open_leads,
    (SELECT count(*) FROM open_credits WHERE rep_id = r.rep_id) AS open_deals,
    (SELECT coalesce(sum(amount), 0) FROM open_credits WHERE rep_id = r.rep_id)::DECIMAL(24, 2) AS open_amount,
    (SELECT count(*) FROM current_leads WHERE rep_id = r.rep_id AND created_at::DATE > left_on) AS leads_after_leaving,
    (SELECT count(*) FROM activities WHERE rep_id = r.rep_id AND activity_ts::DATE > left_on) AS touches_after_leaving
FROM reps AS r
WHERE left_on IS NOT NULL
