-- Current head count per site and day: latest received_at wins; versions = distinct obs_id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_id, obs_date ORDER BY received_at DESC, obs_id DESC) AS r,
           count(DISTINCT obs_id) OVER (PARTITION BY site_id, obs_date) AS versions
    FROM head_counts
)
SELECT site_id, obs_date, people, obs_id, received_at, versions::BIGINT AS versions
FROM ranked WHERE r = 1
