WITH event_days AS (SELECT DISTINCT d FROM (${funnel_events}))
SELECT d AS metric_date, year(d)::INT AS calendar_year, quarter(d)::INT AS calendar_quarter,
    month(d)::INT AS calendar_month, isoyear(d)::INT AS iso_year, week(d)::INT AS iso_week,
    d - (isodow(d) - 1)::INT AS week_start, isodow(d)::INT AS day_of_week, day(d + 1) = 1 AS is_month_end,
    d IN (FROM event_days) AS has_events
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM event_days)
