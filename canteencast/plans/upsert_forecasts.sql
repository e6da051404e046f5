-- Forecast store with the seasonal-naive forecast of each site's next unobserved date.
WITH t AS (
    SELECT site_id, date, log_people,
           lag(log_people, 5) OVER (PARTITION BY site_id ORDER BY date) AS prev
    FROM append_observations
), l AS (
    SELECT site_id, max(CASE WHEN log_people IS NOT NULL THEN date END) AS last_observed
    FROM append_observations GROUP BY site_id
), nxt AS (
    SELECT a.site_id, min(a.date) AS next_date
    FROM append_observations a JOIN l ON l.site_id = a.site_id
    WHERE a.log_people IS NULL AND a.date > l.last_observed GROUP BY a.site_id
), new_rows AS (
    SELECT t.site_id, t.date, t.prev AS log_people, exp(t.prev) AS people, NULL::DOUBLE AS meals
    FROM t JOIN nxt ON nxt.site_id = t.site_id AND nxt.next_date = t.date
)
SELECT e.site_id, e.date, NULL::DOUBLE AS log_people, NULL::DOUBLE AS people, NULL::DOUBLE AS meals
FROM extend_calendar e
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.site_id = e.site_id AND n.date = e.date)
UNION ALL
SELECT * FROM new_rows
