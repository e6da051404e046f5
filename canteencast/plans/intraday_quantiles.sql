-- Work-day occupancy percentiles, linear interpolation.
SELECT c.site_id, c.weekday, c.minute_of_day,
       quantile_cont(c.occupancy::DOUBLE, 0.1) AS q10, quantile_cont(c.occupancy::DOUBLE, 0.25) AS q25,
       quantile_cont(c.occupancy::DOUBLE, 0.75) AS q75, quantile_cont(c.occupancy::DOUBLE, 0.9) AS q90
FROM occupancy_curves c SEMI JOIN workdays w ON c.site_id = w.site_id AND c.date = w.date
GROUP BY c.site_id, c.weekday, c.minute_of_day
