-- Work-day occupancy mean and sample deviation per site, weekday and minute.
SELECT c.site_id, c.weekday, c.minute_of_day, count(*)::BIGINT AS days,
       avg(c.occupancy) AS mean_occupancy, stddev_samp(c.occupancy) AS sd_occupancy
FROM occupancy_curves c SEMI JOIN workdays w ON c.site_id = w.site_id AND c.date = w.date
GROUP BY c.site_id, c.weekday, c.minute_of_day
