-- Every series day as trend, weekday effect and residual.
SELECT
    level, channel, series_id, date, revenue,
    intercept + trend_slope * t AS trend_value,
    multiplier,
    greatest(trend_value * multiplier, 0) AS fitted,
    revenue - fitted AS residual,
    n_obs - t <= 180 AS in_pool
FROM (SELECT *, isodow(date) - 1 AS day_of_week FROM series_daily)
JOIN series_trend USING (level, channel, series_id)
JOIN weekday_seasonality USING (level, channel, series_id, day_of_week)
