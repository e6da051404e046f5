-- Mean of the existing rows 7, 14 and 21 days earlier; NULL if any of them is NULL.
SELECT s.site_id, s.date,
       CASE WHEN count(p.date) > 0 AND count(p.date) = count(p.y) THEN avg(p.y) END AS past_weeks_mean
FROM weekday_series s
LEFT JOIN weekday_series p ON p.site_id = s.site_id AND p.date IN (s.date - 7, s.date - 14, s.date - 21)
GROUP BY s.site_id, s.date
