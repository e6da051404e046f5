-- Centred three-row box filter per site across midnight, zero-padded.
SELECT site_id, ts,
       (coalesce(lag(count_in) OVER w, 0) + count_in + coalesce(lead(count_in) OVER w, 0)) / 3.0 AS smooth_in,
       (coalesce(lag(count_out) OVER w, 0) + count_out + coalesce(lead(count_out) OVER w, 0)) / 3.0 AS smooth_out
FROM occupancy_curves
WINDOW w AS (PARTITION BY site_id ORDER BY ts)
