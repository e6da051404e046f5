-- Serving table with current head counts written in as the log target.
WITH o AS (
    SELECT site_id, obs_date AS date, people FROM latest_head_counts WHERE people IS NOT NULL
)
SELECT e.site_id, e.date,
       CASE WHEN o.people IS NULL THEN e.log_people
            WHEN o.people >= 30 THEN ln(o.people)
            WHEN b.base > 0 THEN ln(b.base) END AS log_people,
       e.is_event, e.is_holiday_adjacent, o.people IS NOT NULL AS observed
FROM extend_calendar e
LEFT JOIN o ON o.site_id = e.site_id AND o.date = e.date
LEFT JOIN base_average b ON b.site_id = e.site_id AND b.date = e.date
