-- Of each site's pages with a count, the one fetched closest to 11:30 local time per day.
WITH local AS (
  SELECT c.site_id, CAST(timezone(s.time_zone, c.fetched_at) AS DATE) AS date, c.count AS people, c.page_id, c.fetched_at, s.time_zone
  FROM extract_page_counts c JOIN sites s ON s.site_id = c.site_id WHERE c.count IS NOT NULL
), off AS (
  SELECT *, (epoch_us(fetched_at) - epoch_us(timezone(time_zone, date + INTERVAL '11 hours 30 minutes'))) / 6e7 AS minutes_off FROM local
)
SELECT site_id, date, people, page_id, fetched_at, minutes_off FROM off
QUALIFY row_number() OVER (PARTITION BY site_id, date ORDER BY abs(minutes_off), fetched_at, page_id) = 1
