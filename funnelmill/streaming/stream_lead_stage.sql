SELECT lead_id, first_touch_at, opps > 0 AS has_opp, lead_stage FROM (${lead_stage_detail})
