-- The streamed occupancy table equals the batch occupancy over all deliveries.
SELECT site_id, ts, date, count_in, count_out, cum_in, cum_out, occupancy FROM occupancy_curves
