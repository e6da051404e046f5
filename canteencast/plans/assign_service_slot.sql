-- Lunch day, forecast in force and day label of each page fetch.
WITH h AS (SELECT DISTINCT day FROM calendar_days WHERE kind = 'holiday'),
l AS (
    SELECT p.page_id, p.site_id, timezone(s.time_zone, p.fetched_at) AS local_ts
    FROM count_pages p JOIN sites s ON s.site_id = p.site_id
), d AS (
    SELECT *, local_ts::DATE AS ld, hour(local_ts) AS hr FROM l
), w AS (
    SELECT d.*, isodow(ld) <= 5 AND ld NOT IN (SELECT day FROM h) AS wk FROM d
), nx AS (SELECT DISTINCT ld FROM w),
g AS (
    SELECT nx.ld, unnest(generate_series(nx.ld + 1, nx.ld + 400, INTERVAL 1 DAY))::DATE AS c FROM nx
), nw AS (
    SELECT ld, min(c) AS nwd FROM g WHERE isodow(c) <= 5 AND c NOT IN (SELECT day FROM h) GROUP BY ld
), r AS (
    SELECT w.page_id, w.site_id, w.local_ts,
           CASE WHEN w.wk AND w.hr <= 12 THEN w.ld ELSE nw.nwd END AS lunch_date,
           CASE WHEN NOT w.wk THEN 'next_day' WHEN w.hr < 10 THEN 'previous_day'
                WHEN w.hr < 13 THEN 'morning_1000' ELSE 'next_day' END AS forecast_kind
    FROM w LEFT JOIN nw ON nw.ld = w.ld
)
SELECT page_id, site_id, local_ts, lunch_date, forecast_kind, strftime(lunch_date, '%A, %-d %B %Y') AS day_label FROM r
