-- Complete weekday snapshot rows with date flags, exceptional days removed, split at the cutoff.
SELECT s.*, f.is_event, (isodow(s.date) - 1)::INTEGER AS weekday,
       CASE WHEN s.date <= DATE '2022-11-13' THEN 'train' ELSE 'test' END AS split,
       (s.date > DATE '2022-11-13' AND s.date < DATE '2022-11-20') AS test_week
FROM daily_snapshots s JOIN date_flags f ON f.site_id = s.site_id AND f.date = s.date
WHERE isodow(s.date) <= 5
  AND s.people_1000 IS NOT NULL AND s.people_1130 IS NOT NULL AND s.people_1220 IS NOT NULL
  AND s.meals_sold IS NOT NULL AND s.drop_1220 IS NOT NULL AND s.drop_meals IS NOT NULL
  AND s.date NOT IN (SELECT day FROM calendar_days WHERE kind IN ('event', 'holiday'))
