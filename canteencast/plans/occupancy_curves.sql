-- Running occupancy per site and local day.
WITH per_site AS (
    SELECT c.site_id, c.ts, timezone(s.time_zone, c.ts) AS local_ts,
           coalesce(sum(c.count_in), 0)::BIGINT AS count_in,
           coalesce(sum(c.count_out), 0)::BIGINT AS count_out
    FROM clean_flow_counts c JOIN sites s ON c.site_id = s.site_id
    GROUP BY c.site_id, c.ts, s.time_zone
), clocked AS (
    SELECT *, local_ts::DATE AS date FROM per_site
)
SELECT site_id, ts, local_ts, date,
       (hour(local_ts) * 60 + minute(local_ts))::INTEGER AS minute_of_day,
       round(hour(local_ts) + minute(local_ts) / 60.0, 2)::DOUBLE AS decimal_hour,
       (isodow(date) - 1)::INTEGER AS weekday,
       dayname(date) AS weekday_name,
       count_in, count_out,
       sum(count_in) OVER w::BIGINT AS cum_in,
       sum(count_out) OVER w::BIGINT AS cum_out,
       (sum(count_in) OVER w - sum(count_out) OVER w)::BIGINT AS occupancy
FROM clocked
WINDOW w AS (PARTITION BY site_id, date ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
