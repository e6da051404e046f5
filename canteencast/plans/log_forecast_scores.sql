-- Seasonal-naive log forecast scored on the log scale and after exp.
WITH p AS (
    SELECT site_id, log_people AS actual, lag(log_people, 5) OVER (PARTITION BY site_id ORDER BY date) AS pred
    FROM fill_closed_days
), r AS (SELECT * FROM p WHERE actual IS NOT NULL AND pred IS NOT NULL)
SELECT site_id, count(*)::BIGINT AS n, avg(abs(pred - actual)) AS log_mae, sqrt(avg((pred - actual) ^ 2)) AS log_rmse,
       sqrt(avg((exp(pred) - exp(actual)) ^ 2)) AS rmse, avg(abs(exp(pred) - exp(actual))) AS mae,
       1 - avg((exp(pred) - exp(actual)) ^ 2) / nullif(var_pop(exp(actual)), 0) AS r2
FROM r GROUP BY site_id
