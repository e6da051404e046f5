-- Entries and exits per site and local day.
SELECT site_id, date, sum(count_in)::BIGINT AS entries, sum(count_out)::BIGINT AS exits,
       count(*)::BIGINT AS intervals, (sum(count_in) - sum(count_out))::BIGINT AS closing_occupancy
FROM occupancy_curves GROUP BY site_id, date
