-- Z-scores with per-site train statistics, one-hot weekday, event flag.
WITH st AS (
    SELECT site_id, avg(people_1000) AS m0, stddev_pop(people_1000) AS s0,
           avg(people_1130) AS m1, stddev_pop(people_1130) AS s1
    FROM training_rows WHERE split = 'train' GROUP BY site_id
)
SELECT r.site_id, r.date,
       CASE WHEN st.s0 <> 0 THEN (r.people_1000 - st.m0) / st.s0 END AS z_people_1000,
       CASE WHEN st.s1 <> 0 THEN (r.people_1130 - st.m1) / st.s1 END AS z_people_1130,
       (r.weekday = 0)::INTEGER AS weekday_0, (r.weekday = 1)::INTEGER AS weekday_1,
       (r.weekday = 2)::INTEGER AS weekday_2, (r.weekday = 3)::INTEGER AS weekday_3,
       (r.weekday = 4)::INTEGER AS weekday_4, r.is_event::INTEGER AS is_event
FROM training_rows r LEFT JOIN st ON st.site_id = r.site_id
