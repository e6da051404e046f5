-- Relative deviation from the seasonal average on the five previous rows.
WITH d AS (
    SELECT s.site_id, s.date,
           CASE WHEN b.base <> 0 THEN (s.y - b.base) / b.base END AS dev
    FROM weekday_series s LEFT JOIN base_average b ON b.site_id = s.site_id AND b.date = s.date
)
SELECT site_id, date,
       lag(dev, 1) OVER w AS deviation_lag_1, lag(dev, 2) OVER w AS deviation_lag_2,
       lag(dev, 3) OVER w AS deviation_lag_3, lag(dev, 4) OVER w AS deviation_lag_4,
       lag(dev, 5) OVER w AS deviation_lag_5
FROM d WINDOW w AS (PARTITION BY site_id ORDER BY date)
