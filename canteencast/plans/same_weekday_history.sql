-- Rows of the same weekday one to four weeks before each anchor day.
WITH anchors AS (SELECT DISTINCT site_id, date FROM occupancy_curves),
wanted AS (
    SELECT a.site_id, a.date AS anchor_date, k.weeks_back::INTEGER AS weeks_back,
           (a.date - INTERVAL (7 * k.weeks_back) DAY)::DATE AS date
    FROM anchors a, (SELECT unnest(range(1, 5)) AS weeks_back) k
)
SELECT w.site_id, w.anchor_date, w.weeks_back, c.ts, c.minute_of_day, c.occupancy
FROM wanted w JOIN occupancy_curves c ON c.site_id = w.site_id AND c.date = w.date
