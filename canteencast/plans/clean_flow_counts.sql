-- One row per (sensor_id, ts): latest load wins, repeats merge, negative counts are NULL.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
                THEN timezone('UTC', try_strptime(ts_text, '%Y-%m-%dT%H:%MZ')) END AS ts
    FROM flow_counts
), good AS (
    SELECT * FROM parsed WHERE ts IS NOT NULL
), latest AS (
    SELECT sensor_id, ts, max(loaded_at) AS loaded_at FROM good GROUP BY sensor_id, ts
)
SELECT g.sensor_id,
       max(g.site_id) AS site_id,
       g.ts,
       max(CASE WHEN g.count_in >= 0 THEN g.count_in END) AS count_in,
       max(CASE WHEN g.count_out >= 0 THEN g.count_out END) AS count_out,
       max(g.source_file) AS source_file,
       g.loaded_at
FROM good g JOIN latest l ON g.sensor_id = l.sensor_id AND g.ts = l.ts AND g.loaded_at = l.loaded_at
GROUP BY g.sensor_id, g.ts, g.loaded_at
