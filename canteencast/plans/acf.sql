-- Sample autocorrelation of the non-null log target up to 40 lags.
WITH v AS (
    SELECT site_id, log_people AS y, row_number() OVER (PARTITION BY site_id ORDER BY date) - 1 AS pos
    FROM fill_closed_days WHERE log_people IS NOT NULL
), c AS (
    SELECT site_id, pos, y - avg(y) OVER (PARTITION BY site_id) AS d, count(*) OVER (PARTITION BY site_id) AS n FROM v
), k AS (SELECT unnest(range(0, 41)) AS lag),
s AS (
    SELECT a.site_id, k.lag, sum(a.d * b.d) AS s
    FROM c a CROSS JOIN k JOIN c b ON b.site_id = a.site_id AND b.pos = a.pos + k.lag
    WHERE k.lag <= least(40, a.n - 1) GROUP BY a.site_id, k.lag
), t AS (SELECT site_id, sum(d * d) AS ss FROM c GROUP BY site_id)
SELECT s.site_id, s.lag::INTEGER AS lag, CASE WHEN t.ss <> 0 THEN s.s / t.ss END AS acf
FROM s JOIN t ON t.site_id = s.site_id
