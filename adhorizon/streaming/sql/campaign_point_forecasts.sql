-- Each campaign's trend and 30-day point forecast.
SELECT
    channel, series_id AS campaign_id, n_obs, last_date, revenue_mean, spend_mean, trend_slope, trend, point_total,
    if(spend_mean > 0, point_total / (spend_mean * 30), 0) AS point_roas
FROM point_totals
JOIN (SELECT level, channel, series_id, trend FROM series_trend) USING (level, channel, series_id)
WHERE level = 'campaign' AND forecast_period_days = 30
