-- Seasonal-naive head-count forecast (five rows back) scored per site.
WITH p AS (
    SELECT site_id, filled_people AS actual, lag(filled_people, 5) OVER (PARTITION BY site_id ORDER BY date) AS pred
    FROM fill_closed_days
), r AS (SELECT * FROM p WHERE actual IS NOT NULL AND pred IS NOT NULL)
SELECT site_id, count(*)::BIGINT AS n, sqrt(avg((pred - actual) ^ 2)) AS rmse, avg(abs(pred - actual)) AS mae,
       1 - avg((pred - actual) ^ 2) / nullif(var_pop(actual), 0) AS r2,
       avg(CASE WHEN actual > 0 AND pred > 0 THEN abs(ln(pred / actual)) END) AS maloge
FROM r GROUP BY site_id
