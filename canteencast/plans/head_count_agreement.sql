WITH pairs AS (
  SELECT h.site_id, h.people, CAST(s.people_1130 AS DOUBLE) AS sensor
  FROM latest_head_counts h JOIN daily_snapshots s ON s.site_id = h.site_id AND s.date = h.obs_date
  WHERE h.people IS NOT NULL AND s.people_1130 IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY site_id ORDER BY people) + (count(*) OVER (PARTITION BY site_id, people) - 1) / 2.0 AS rp,
         rank() OVER (PARTITION BY site_id ORDER BY sensor) + (count(*) OVER (PARTITION BY site_id, sensor) - 1) / 2.0 AS rs
  FROM pairs
)
SELECT site_id, count(*) AS days, median(people / sensor) FILTER (WHERE sensor > 0) AS ratio,
       median(people - sensor) AS median_difference, median(abs(people - sensor)) AS median_abs_difference,
       CASE WHEN min(people) < max(people) AND min(sensor) < max(sensor) THEN corr(rp, rs) END AS rank_correlation
FROM ranked GROUP BY site_id
