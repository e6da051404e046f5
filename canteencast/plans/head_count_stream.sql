-- The streamed head-count table equals the batch merge of all head counts.
SELECT site_id, obs_date, people, obs_id, received_at FROM latest_head_counts
