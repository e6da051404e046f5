-- Sensor-days whose reporting grid (multiples of the sensor interval since the epoch) has
-- intervals that were never delivered, between the sensor's first and last delivered interval.
WITH rows AS (
    SELECT c.site_id, c.sensor_id, c.ts, d.interval_minutes::BIGINT * 60 AS step, s.time_zone,
           timezone(s.time_zone, c.ts)::DATE AS date,
           (epoch(c.ts)::BIGINT % (d.interval_minutes::BIGINT * 60)) = 0 AS on_grid
    FROM clean_flow_counts c
    JOIN door_sensors d ON c.sensor_id = d.sensor_id
    JOIN sites s ON c.site_id = s.site_id
), span AS (
    SELECT site_id, sensor_id, step, time_zone, min(ts) AS first_ts, max(ts) AS last_ts,
           min(date) AS first_date, max(date) AS last_date
    FROM rows GROUP BY site_id, sensor_id, step, time_zone
), days AS (
    SELECT site_id, sensor_id, step, time_zone, first_ts, last_ts,
           unnest(generate_series(first_date::TIMESTAMP, last_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
    FROM span
), counts AS (
    SELECT site_id, sensor_id, date,
           count(*) FILTER (WHERE on_grid) AS present,
           count(*) FILTER (WHERE NOT on_grid) AS off_grid
    FROM rows GROUP BY site_id, sensor_id, date
), bounds AS (
    SELECT d.site_id, d.sensor_id, d.date, d.step,
           greatest(epoch(timezone(d.time_zone, d.date::TIMESTAMP)), epoch(d.first_ts)) AS a,
           least(epoch(timezone(d.time_zone, (d.date + 1)::TIMESTAMP)), epoch(d.last_ts) + d.step) AS b,
           coalesce(c.present, 0) AS present, coalesce(c.off_grid, 0) AS off_grid
    FROM days d LEFT JOIN counts c ON d.site_id = c.site_id AND d.sensor_id = c.sensor_id AND d.date = c.date
), graded AS (
    SELECT *, greatest(ceil(b / step) - ceil(a / step), 0)::BIGINT AS expected FROM bounds
)
SELECT site_id, sensor_id, date,
       expected AS expected_intervals,
       present::BIGINT AS present_intervals,
       greatest(expected - present, 0)::BIGINT AS missing_intervals,
       off_grid::BIGINT AS off_grid_intervals,
       present::DOUBLE / expected AS coverage
FROM graded
WHERE expected - present > 0
