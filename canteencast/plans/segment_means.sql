-- Work-day means overall and by month third, weekday, month, week and event flag.
WITH rows AS (
    SELECT s.*, coalesce(cal.is_event, 0) AS is_event, isodow(s.date) - 1 AS wd
    FROM daily_snapshots s
    SEMI JOIN workdays w ON s.site_id = w.site_id AND s.date = w.date
    LEFT JOIN calendar_by_date cal ON cal.date = s.date
), tagged AS (
    SELECT site_id, 'all' AS dim, 0 AS value, people_1130, meals_sold FROM rows
    UNION ALL SELECT site_id, 'month_third', round((day(date) - 5) / 11.0)::INTEGER, people_1130, meals_sold FROM rows
    UNION ALL SELECT site_id, 'weekday', wd::INTEGER, people_1130, meals_sold FROM rows WHERE wd BETWEEN 0 AND 4
    UNION ALL SELECT site_id, 'month', month(date)::INTEGER, people_1130, meals_sold FROM rows
    UNION ALL SELECT site_id, 'week', round((date - DATE '2022-03-01') / 7.0)::INTEGER, people_1130, meals_sold FROM rows
    UNION ALL SELECT site_id, 'event', is_event::INTEGER, people_1130, meals_sold FROM rows WHERE wd BETWEEN 1 AND 3
)
SELECT site_id, dim, value::INTEGER AS value, count(*)::BIGINT AS days,
       avg(people_1130) AS mean_people, avg(meals_sold) AS mean_meals
FROM tagged GROUP BY site_id, dim, value
