-- Log target with event and holiday-adjacent flags per site weekday.
SELECT f.site_id, f.date, f.log_people, coalesce(c.is_event, 0) AS is_event,
       coalesce(c.is_holiday_adjacent, 0) AS is_holiday_adjacent
FROM fill_closed_days f LEFT JOIN calendar_by_date c ON c.date = f.date
