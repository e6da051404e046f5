-- Seasonal average at alpha 0.2.
SELECT site_id, date, ewma AS base FROM seasonal_ewma WHERE alpha = 0.2
