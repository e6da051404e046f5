-- Mean of the five previous log targets, gap to it, and lagged gaps.
WITH r AS (
    SELECT site_id, date, log_people,
           CASE WHEN count(log_people) OVER p = 5 THEN avg(log_people) OVER p END AS rolling_mean
    FROM fill_closed_days
    WINDOW p AS (PARTITION BY site_id ORDER BY date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), g AS (SELECT *, log_people - rolling_mean AS gap FROM r)
SELECT site_id, date, rolling_mean, gap,
       lag(gap, 1) OVER w AS gap_lag_1, lag(gap, 2) OVER w AS gap_lag_2, lag(gap, 3) OVER w AS gap_lag_3,
       lag(gap, 4) OVER w AS gap_lag_4, lag(gap, 5) OVER w AS gap_lag_5
FROM g WINDOW w AS (PARTITION BY site_id ORDER BY date)
