-- 11:30 head count exactly k calendar days earlier.
WITH k AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 14, 21, 28]) AS k)
SELECT s.site_id, s.date, k.k::INTEGER AS k, p.people_1130 AS lag_value
FROM daily_snapshots s CROSS JOIN k
LEFT JOIN daily_snapshots p ON p.site_id = s.site_id AND p.date = s.date - k.k
