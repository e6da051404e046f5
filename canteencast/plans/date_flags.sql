-- Date and calendar indicator columns for every snapshot day.
WITH d AS (
    SELECT site_id, date, (isodow(date) - 1)::INTEGER AS weekday, month(date) AS m, day(date) AS dom
    FROM daily_snapshots
)
SELECT d.site_id, d.date, d.weekday,
       (weekday = 0)::INTEGER AS is_mon, (weekday = 1)::INTEGER AS is_tue, (weekday = 2)::INTEGER AS is_wed,
       (weekday = 3)::INTEGER AS is_thu, (weekday = 4)::INTEGER AS is_fri,
       (m IN (4, 5, 9, 10))::INTEGER AS is_spring_autumn, (m IN (6, 7, 8))::INTEGER AS is_summer,
       (m IN (11, 12, 1, 2, 3))::INTEGER AS is_winter,
       (dom BETWEEN 1 AND 8)::INTEGER AS month_part_0, (dom BETWEEN 9 AND 15)::INTEGER AS month_part_1,
       (dom BETWEEN 16 AND 23)::INTEGER AS month_part_2, (dom BETWEEN 24 AND 31)::INTEGER AS month_part_3,
       coalesce(c.is_event, 0) AS is_event,
       coalesce(nx.is_event, 0) AS is_before_event,
       coalesce(pv.is_event, 0) AS is_after_event,
       coalesce(c.is_holiday, 0) AS is_holiday,
       coalesce(c.is_holiday_adjacent, 0) AS is_holiday_adjacent,
       coalesce(c.is_regional_holiday, 0) AS is_regional_holiday,
       coalesce(c.is_vacation, 0) AS is_vacation
FROM d
LEFT JOIN calendar_by_date c ON c.date = d.date
LEFT JOIN calendar_by_date nx ON nx.date = d.date + 1
LEFT JOIN calendar_by_date pv ON pv.date = d.date - 1
