-- Normal ranges for the series with fewer than five days.
SELECT
    level, channel, series_id, forecast_period_days, n_obs,
    greatest(point_total - 1.2816 * revenue_std * sqrt(forecast_period_days), 0) AS revenue_p10,
    point_total AS revenue_p50,
    point_total + 1.2816 * revenue_std * sqrt(forecast_period_days) AS revenue_p90,
    if(spend_mean > 0, revenue_p10 / (spend_mean * forecast_period_days), 0) AS roas_p10,
    if(spend_mean > 0, revenue_p50 / (spend_mean * forecast_period_days), 0) AS roas_p50,
    if(spend_mean > 0, revenue_p90 / (spend_mean * forecast_period_days), 0) AS roas_p90
FROM point_totals
WHERE n_obs < 5
