-- Weight-normalised exponential mean (alpha 0.2) of all earlier log targets.
WITH n AS (
    SELECT site_id, date, log_people AS y, row_number() OVER (PARTITION BY site_id ORDER BY date) AS pos
    FROM fill_closed_days
)
SELECT t.site_id, t.date,
       sum(power(0.8, t.pos - 1 - e.pos) * e.y) / sum(CASE WHEN e.y IS NOT NULL THEN power(0.8, t.pos - 1 - e.pos) END) AS ewma
FROM n t LEFT JOIN n e ON e.site_id = t.site_id AND e.pos < t.pos
GROUP BY t.site_id, t.date
