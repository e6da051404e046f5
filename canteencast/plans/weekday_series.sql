-- Monday-to-Friday 11:30 head counts per site.
SELECT site_id, date, people_1130::DOUBLE AS y FROM daily_snapshots WHERE isodow(date) <= 5
