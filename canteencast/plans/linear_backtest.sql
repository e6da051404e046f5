-- Walk-forward OLS of meals on 1, p, p^2 fitted on the rows before each origin from row 150.
WITH r AS (
    SELECT site_id, date, people_1130::DOUBLE AS p, meals_sold AS y
    FROM daily_snapshots
    WHERE isodow(date) <= 5 AND people_1130 IS NOT NULL AND meals_sold IS NOT NULL
), n AS (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY date) - 1 AS pos FROM r
), pairs AS (
    SELECT o.site_id, o.date, o.pos, o.p AS p0, o.y AS actual, e.p, e.y
    FROM n o JOIN n e ON e.site_id = o.site_id AND e.pos < o.pos
    WHERE o.pos >= 150
), c AS (
    SELECT site_id, date, any_value(p0) AS p0, any_value(actual) AS actual, count(DISTINCT p) AS nd,
           avg(p) AS m, stddev_pop(p) AS s
    FROM pairs GROUP BY site_id, date
), z AS (
    SELECT pr.site_id, pr.date, (pr.p - c.m) / c.s AS u, pr.y FROM pairs pr JOIN c USING (site_id, date)
), g AS (
    SELECT site_id, date, count(*)::DOUBLE AS s0, sum(u) AS s1, sum(u * u) AS s2, sum(u * u * u) AS s3,
           sum(u * u * u * u) AS s4, sum(y) AS t0, sum(y * u) AS t1, sum(y * u * u) AS t2
    FROM z GROUP BY site_id, date
), d AS (
    SELECT g.*, c.actual, c.nd, (c.p0 - c.m) / c.s AS u0,
           s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det,
           t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2) AS d0,
           s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2) AS d1,
           s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2) AS d2
    FROM g JOIN c USING (site_id, date)
)
SELECT site_id, date, actual,
       CASE WHEN nd >= 3 THEN d0 / det + d1 / det * u0 + d2 / det * u0 * u0 END AS pred
FROM d
