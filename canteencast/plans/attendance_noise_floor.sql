-- Attendance rate and independent-attendance error floor per site and weekday.
WITH r AS (
    SELECT s.site_id, (isodow(s.date) - 1)::INTEGER AS weekday, avg(s.people_1130) / any_value(t.capacity) AS p,
           any_value(t.capacity) AS n
    FROM daily_snapshots s
    SEMI JOIN workdays w ON w.site_id = s.site_id AND w.date = s.date
    JOIN sites t ON t.site_id = s.site_id
    WHERE s.people_1130 IS NOT NULL AND t.capacity IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, weekday, p,
       CASE WHEN p BETWEEN 0 AND 1 THEN sqrt(n * p * (1 - p)) END AS rmse_floor,
       CASE WHEN p BETWEEN 0 AND 1 THEN sqrt(n * p * (1 - p)) * sqrt(2 / pi()) END AS mae_floor
FROM r
