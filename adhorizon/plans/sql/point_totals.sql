-- Each model with its point total over 30, 60 and 90 days.
SELECT series_models.*, day_ahead AS forecast_period_days, point_total
FROM series_models
JOIN point_forecast USING (level, channel, series_id)
WHERE day_ahead IN (30, 60, 90)
