-- Occupancy at 10:00, 11:30 and 12:20 per site day with meals sold and drops.
WITH snaps AS (
    SELECT site_id, date,
           max(CASE WHEN minute_of_day = 600 THEN occupancy END) AS people_1000,
           max(CASE WHEN minute_of_day = 690 THEN occupancy END) AS people_1130,
           max(CASE WHEN minute_of_day = 740 THEN occupancy END) AS people_1220
    FROM occupancy_curves GROUP BY site_id, date
    HAVING max(CASE WHEN minute_of_day = 740 THEN 1 ELSE 0 END) = 1
)
SELECT s.site_id, s.date, s.people_1000, s.people_1130, s.people_1220, m.meals_sold,
       CASE WHEN s.people_1000 <> 0 THEN (s.people_1000 - s.people_1220)::DOUBLE / s.people_1000 END AS drop_1220,
       CASE WHEN s.people_1000 <> 0 THEN (s.people_1000 - m.meals_sold)::DOUBLE / s.people_1000 END AS drop_meals
FROM snaps s LEFT JOIN clean_meal_sales m ON s.site_id = m.site_id AND s.date = m.date
