-- Unpenalised 12:20-on-10:00 regression per site and weekday.
WITH g AS (
    SELECT site_id, (isodow(date) - 1)::INTEGER AS weekday, count(*)::BIGINT AS n,
           regr_intercept(people_1220, people_1000) AS intercept, regr_slope(people_1220, people_1000) AS slope,
           regr_sxx(people_1220, people_1000) AS sxx, regr_sxy(people_1220, people_1000) AS sxy,
           regr_syy(people_1220, people_1000) AS syy
    FROM daily_snapshots
    WHERE isodow(date) <= 5 AND people_1000 IS NOT NULL AND people_1220 IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, weekday, n,
       CASE WHEN n >= 2 AND sxx > 0 THEN intercept END AS intercept,
       CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS slope,
       CASE WHEN n >= 2 AND sxx > 0 THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / n) END AS rmse
FROM g
