-- Degree-two monomials of the scaled counts, z-scored again on train rows.
WITH t AS (
    SELECT e.site_id, e.date, r.split, e.z_people_1000 AS a, e.z_people_1130 AS b,
           e.z_people_1000 * e.z_people_1000 AS a2, e.z_people_1000 * e.z_people_1130 AS ab,
           e.z_people_1130 * e.z_people_1130 AS b2
    FROM encode_features e JOIN training_rows r ON r.site_id = e.site_id AND r.date = e.date
), st AS (
    SELECT site_id,
           avg(a) AS ma, stddev_pop(a) AS sa, avg(b) AS mb, stddev_pop(b) AS sb,
           avg(a2) AS ma2, stddev_pop(a2) AS sa2, avg(ab) AS mab, stddev_pop(ab) AS sab,
           avg(b2) AS mb2, stddev_pop(b2) AS sb2
    FROM t WHERE split = 'train' GROUP BY site_id
)
SELECT t.site_id, t.date,
       CASE WHEN sa <> 0 THEN (a - ma) / sa END AS a, CASE WHEN sb <> 0 THEN (b - mb) / sb END AS b,
       CASE WHEN sa2 <> 0 THEN (a2 - ma2) / sa2 END AS a2, CASE WHEN sab <> 0 THEN (ab - mab) / sab END AS ab,
       CASE WHEN sb2 <> 0 THEN (b2 - mb2) / sb2 END AS b2
FROM t LEFT JOIN st ON st.site_id = t.site_id
