-- Last observed date, next date without a target and holes per site.
WITH l AS (SELECT site_id, max(CASE WHEN log_people IS NOT NULL THEN date END) AS last_observed FROM extend_calendar GROUP BY site_id)
SELECT e.site_id, any_value(l.last_observed) AS last_observed,
       min(CASE WHEN e.log_people IS NULL AND e.date > l.last_observed THEN e.date END) AS next_date,
       coalesce(bool_or(e.log_people IS NULL AND e.date < l.last_observed), false) AS has_gap
FROM extend_calendar e JOIN l ON l.site_id = e.site_id GROUP BY e.site_id
