-- Morning rain mean, rain flag, and signed rain value per station and day.
WITH daily AS (
    SELECT station_code, date,
           coalesce(avg(CASE WHEN parameter = 'RainDur' AND clock IN ('10:00', '11:00', '12:00') THEN value END), 0.0) AS rain_mean
    FROM clean_weather GROUP BY station_code, date
), noon AS (
    SELECT station_code, avg(value) AS noon_mean FROM clean_weather
    WHERE parameter = 'RainDur' AND clock = '12:00' AND value IS NOT NULL GROUP BY station_code
)
SELECT d.station_code, d.date, d.rain_mean, (d.rain_mean > 0)::INTEGER AS is_rain,
       CASE WHEN d.rain_mean > 0 THEN d.rain_mean ELSE -n.noon_mean END AS rain_signed
FROM daily d LEFT JOIN noon n ON d.station_code = n.station_code
