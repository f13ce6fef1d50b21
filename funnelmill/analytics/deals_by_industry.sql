SELECT industry, stage_name, count(*) AS opps, sum(amount)::DECIMAL(24, 2) AS total_amount,
    max(close_date) AS last_close_at
FROM opportunities LEFT JOIN accounts USING (account_id)
WHERE close_date::DATE BETWEEN '2025-10-01' AND '2025-12-11' AND (stage_name IS NULL OR stage_name <> 'Won''t Renew')
GROUP BY industry, stage_name
