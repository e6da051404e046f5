-- Seasonal-naive predictions of head count and meals beside actual values, with bands.
WITH s AS (
    SELECT site_id, date, people_1130::DOUBLE AS ap, meals_sold AS am,
           lag(people_1130, 5) OVER w::DOUBLE AS pp, lag(meals_sold, 5) OVER w AS pm
    FROM daily_snapshots WHERE isodow(date) <= 5
    WINDOW w AS (PARTITION BY site_id ORDER BY date)
), l AS (
    SELECT site_id, date, 'people' AS target, ap AS actual, pp AS pred, 21.7 AS band FROM s
    UNION ALL SELECT site_id, date, 'meals', am, pm, 21.9 FROM s
)
SELECT site_id, date, target, actual, pred, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       pred - band AS lower, pred + band AS upper
FROM l
