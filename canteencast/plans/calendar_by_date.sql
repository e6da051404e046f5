-- Calendar flags per listed date or date inside a listed range.
WITH listed AS (
    SELECT day AS date, kind, false AS in_range FROM calendar_days
), spans AS (
    SELECT unnest(generate_series(least(range_start, range_end), greatest(range_start, range_end), INTERVAL 1 DAY))::DATE AS date,
           kind, true AS in_range
    FROM calendar_ranges
), allrows AS (SELECT * FROM listed UNION ALL SELECT * FROM spans)
SELECT date,
       max(CASE WHEN kind = 'event' AND NOT in_range THEN 1 ELSE 0 END)::INTEGER AS is_event,
       max(CASE WHEN kind = 'holiday' AND NOT in_range THEN 1 ELSE 0 END)::INTEGER AS is_holiday,
       max(CASE WHEN kind = 'holiday_adjacent' AND NOT in_range THEN 1 ELSE 0 END)::INTEGER AS is_holiday_adjacent,
       max(CASE WHEN kind = 'regional_holiday' AND NOT in_range THEN 1 ELSE 0 END)::INTEGER AS is_regional_holiday,
       max(CASE WHEN kind = 'vacation' AND in_range THEN 1 ELSE 0 END)::INTEGER AS is_vacation
FROM allrows GROUP BY date
