-- Rows 150 to 201 (zero-based) of each site's weekday series.
WITH p AS (
    SELECT site_id, date, (row_number() OVER (PARTITION BY site_id ORDER BY date) - 1)::INTEGER AS pos, y
    FROM weekday_series
)
SELECT site_id, date, pos, y::BIGINT AS y FROM p WHERE pos >= 150 AND pos < 202
