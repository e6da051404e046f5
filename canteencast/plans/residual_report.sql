-- Seasonal-naive errors per site and weekday.
WITH p AS (
    SELECT site_id, date, filled_people AS actual,
           lag(filled_people, 5) OVER (PARTITION BY site_id ORDER BY date) AS pred
    FROM fill_closed_days
)
SELECT site_id, (isodow(date) - 1)::INTEGER AS weekday, count(*)::BIGINT AS n, avg(pred - actual) AS mean_error,
       avg(abs(pred - actual)) AS mean_abs_error, avg((pred - actual) ^ 2) AS mean_sq_error
FROM p WHERE actual IS NOT NULL AND pred IS NOT NULL GROUP BY ALL
