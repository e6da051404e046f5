-- One row per station, date, clock and parameter; repeats averaged.
SELECT station_code, try_strptime(substr(stamp, 1, 10), '%Y-%m-%d')::DATE AS date,
       substr(stamp, 12, 5) AS clock, parameter, avg(value) AS value
FROM weather_readings
WHERE try_strptime(substr(stamp, 1, 10), '%Y-%m-%d') IS NOT NULL
GROUP BY ALL
