-- Per delivered file: rows, bad timestamps, repeats, superseded, kept, null counts, months.
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}Z')
                THEN try_strptime(ts_text, '%Y-%m-%dT%H:%MZ') END AS ts
    FROM flow_counts
), good AS (
    SELECT source_file, ts,
           row_number() OVER (PARTITION BY sensor_id, ts, loaded_at ORDER BY source_file) > 1 AS is_repeat,
           loaded_at < max(loaded_at) OVER (PARTITION BY sensor_id, ts) AS is_older
    FROM parsed WHERE ts IS NOT NULL
), g AS (
    SELECT source_file,
           count(*) FILTER (WHERE is_repeat) AS repeats,
           count(*) FILTER (WHERE NOT is_repeat AND is_older) AS superseded,
           count(DISTINCT date_trunc('month', ts)) AS ts_months
    FROM good GROUP BY source_file
), a AS (
    SELECT source_file, count(*) AS rows,
           count(*) FILTER (WHERE ts IS NULL) AS bad_ts,
           count(*) FILTER (WHERE count_in IS NULL OR count_out IS NULL) AS null_counts
    FROM parsed GROUP BY source_file
)
SELECT a.source_file, a.rows, a.bad_ts,
       coalesce(g.repeats, 0)::BIGINT AS repeats,
       coalesce(g.superseded, 0)::BIGINT AS superseded,
       (a.rows - a.bad_ts - coalesce(g.repeats, 0) - coalesce(g.superseded, 0))::BIGINT AS kept,
       a.null_counts,
       coalesce(g.ts_months, 0)::BIGINT AS ts_months
FROM a LEFT JOIN g ON a.source_file = g.source_file
