-- Weekday counts with NULLs filled by the site's training median.
WITH r AS (SELECT * FROM daily_snapshots WHERE isodow(date) <= 5),
m AS (
    SELECT site_id,
           median(CASE WHEN date <= DATE '2022-11-13' THEN people_1000::DOUBLE END) AS m0,
           median(CASE WHEN date <= DATE '2022-11-13' THEN people_1130::DOUBLE END) AS m1
    FROM r GROUP BY site_id
)
SELECT r.site_id, r.date, coalesce(r.people_1000::DOUBLE, m.m0) AS people_1000,
       coalesce(r.people_1130::DOUBLE, m.m1) AS people_1130
FROM r LEFT JOIN m ON m.site_id = r.site_id
