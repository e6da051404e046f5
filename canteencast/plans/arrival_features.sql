WITH hourly AS (
  SELECT site_id, date, minute_of_day // 60 AS hour, CAST(sum(count_in) AS BIGINT) AS entries
  FROM occupancy_curves WHERE minute_of_day < 600 GROUP BY ALL
), days AS (
  SELECT site_id, date, people_1000 - people_1220 AS leavers,
         row_number() OVER (PARTITION BY site_id ORDER BY date) AS pos
  FROM daily_snapshots WHERE isodow(date) <= 5
), arrived AS (
  SELECT d.site_id, d.date, list(h.entries ORDER BY r.hour) AS arrivals
  FROM days d CROSS JOIN range(10) r(hour)
  LEFT JOIN hourly h ON h.site_id = d.site_id AND h.date = d.date AND h.hour = r.hour
  GROUP BY ALL
)
SELECT d.site_id, d.date, a.arrivals, p.leavers AS leavers_previous, w1.leavers AS leavers_week_1,
       w2.leavers AS leavers_week_2, w3.leavers AS leavers_week_3
FROM days d JOIN arrived a ON a.site_id = d.site_id AND a.date = d.date
LEFT JOIN days p ON p.site_id = d.site_id AND p.pos = d.pos - 1
LEFT JOIN days w1 ON w1.site_id = d.site_id AND w1.date = d.date - 7
LEFT JOIN days w2 ON w2.site_id = d.site_id AND w2.date = d.date - 14
LEFT JOIN days w3 ON w3.site_id = d.site_id AND w3.date = d.date - 21
