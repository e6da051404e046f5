-- Workday above 25 people at 12:20; below it holiday on weekdays, closed otherwise.
SELECT site_id, date, people_1220,
       CASE WHEN people_1220 > 25 THEN 'workday'
            WHEN people_1220 < 25 AND isodow(date) <= 5 THEN 'holiday'
            WHEN people_1220 < 25 THEN 'closed' END AS day_class
FROM daily_snapshots
