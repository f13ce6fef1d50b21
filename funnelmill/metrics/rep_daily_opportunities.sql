SELECT * FROM (${rep_opportunities_of_all_days}) WHERE metric_date IN (${quarter_days})
