-- Noon temperature forward-filled, its deviation from the last ten station rows, noon rain.
WITH daily AS (
    SELECT station_code, date,
           max(CASE WHEN parameter = 'T' AND clock = '12:00' THEN value END) AS temperature_raw,
           max(CASE WHEN parameter = 'RainDur' AND clock = '12:00' THEN value END) AS rain_minutes
    FROM clean_weather GROUP BY station_code, date
), filled AS (
    SELECT *, last_value(temperature_raw IGNORE NULLS) OVER (PARTITION BY station_code ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temperature
    FROM daily
)
SELECT station_code, date, temperature_raw, temperature,
       CASE WHEN count(temperature) OVER w = 10 THEN temperature - avg(temperature) OVER w END AS temp_deviation,
       rain_minutes
FROM filled
WINDOW w AS (PARTITION BY station_code ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
