-- Ordinary and seasonal differences of the log target by row position.
WITH l AS (
    SELECT site_id, date, log_people AS x0,
           lag(log_people, 1) OVER w AS x1, lag(log_people, 5) OVER w AS x5,
           lag(log_people, 6) OVER w AS x6, lag(log_people, 10) OVER w AS x10
    FROM fill_closed_days WINDOW w AS (PARTITION BY site_id ORDER BY date)
)
SELECT site_id, date, 1 AS d, 0 AS seasonal_d, x0 - x1 AS value FROM l
UNION ALL SELECT site_id, date, 0, 1, x0 - x5 FROM l
UNION ALL SELECT site_id, date, 1, 1, x0 - x1 - x5 + x6 FROM l
UNION ALL SELECT site_id, date, 0, 2, x0 - 2 * x5 + x10 FROM l
