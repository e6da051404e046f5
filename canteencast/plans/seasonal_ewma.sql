-- Same-weekday exponential average of earlier weeks, skipping closed days, ten alphas.
WITH RECURSIVE s AS (
    SELECT site_id, date, y, isodow(date) AS wd,
           row_number() OVER (PARTITION BY site_id, isodow(date) ORDER BY date) AS rn
    FROM weekday_series
), a AS (
    SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])::DOUBLE AS alpha
), r AS (
    SELECT s.site_id, s.wd, s.rn, s.date, s.y, a.alpha, NULL::DOUBLE AS e FROM s, a WHERE s.rn = 1
    UNION ALL
    SELECT n.site_id, n.wd, n.rn, n.date, n.y, r.alpha,
           CASE WHEN n.date <> r.date + 7 THEN NULL
                WHEN r.y < 30 THEN r.e
                WHEN r.e IS NULL THEN r.y
                ELSE r.alpha * r.y + (1 - r.alpha) * r.e END
    FROM r JOIN s n ON n.site_id = r.site_id AND n.wd = r.wd AND n.rn = r.rn + 1
)
SELECT site_id, date, alpha, e AS ewma, CASE WHEN e > 0 THEN ln(e) END AS log_ewma FROM r
