-- Closed days replaced by the seasonal average; log of the result.
WITH f AS (
    SELECT s.site_id, s.date,
           CASE WHEN s.y IS NULL THEN NULL WHEN s.y >= 30 THEN s.y ELSE b.base END AS filled_people
    FROM weekday_series s LEFT JOIN base_average b ON b.site_id = s.site_id AND b.date = s.date
)
SELECT site_id, date, filled_people, CASE WHEN filled_people > 0 THEN ln(filled_people) END AS log_people FROM f
