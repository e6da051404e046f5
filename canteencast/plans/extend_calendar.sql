-- Serving rows plus future weekdays 2023-07-03 .. 2024-01-01 that a site lacks.
WITH sites_in AS (SELECT DISTINCT site_id FROM serving_features),
future AS (
    SELECT s.site_id, g.d::DATE AS date
    FROM sites_in s, (SELECT unnest(generate_series(DATE '2023-07-03', DATE '2024-01-01', INTERVAL 1 DAY)) AS d) g
    WHERE isodow(g.d) <= 5
)
SELECT site_id, date, log_people, is_event, is_holiday_adjacent FROM serving_features
UNION ALL
SELECT f.site_id, f.date, NULL::DOUBLE, coalesce(c.is_event, 0), coalesce(c.is_holiday_adjacent, 0)
FROM future f
LEFT JOIN calendar_by_date c ON c.date = f.date
WHERE NOT EXISTS (SELECT 1 FROM serving_features x WHERE x.site_id = f.site_id AND x.date = f.date)
