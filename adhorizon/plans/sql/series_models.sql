-- The model table.
WITH spans AS (
    SELECT level, channel, series_id, max(date) AS last_date, avg(spend) AS spend_mean FROM series_daily GROUP BY ALL
),
weeks AS (
    SELECT level, channel, series_id, list(multiplier ORDER BY day_of_week) AS seasonal_dow
    FROM weekday_seasonality
    GROUP BY ALL
),
pools AS (
    SELECT level, channel, series_id, list(residual ORDER BY date) AS residual_pool
    FROM fit_residuals
    WHERE in_pool
    GROUP BY ALL
),
earliest AS (
    SELECT
        'campaign' AS level, channel, campaign_id AS series_id,
        arg_min(campaign_name, date) AS first_name, arg_min(campaign_type, date) AS first_type
    FROM facts
    GROUP BY ALL
)
SELECT
    level, channel, series_id,
    coalesce(first_name, 'ALL_CAMPAIGNS') AS campaign_name,
    coalesce(first_type, if(level = 'channel', 'ALL_TYPES', series_id)) AS campaign_type,
    n_obs, last_date, revenue_mean, revenue_std, spend_mean, trend_slope, seasonal_dow, residual_pool,
    hist_roas_p10, hist_roas_p50, hist_roas_p90
FROM series_trend
JOIN spans USING (level, channel, series_id)
JOIN weeks USING (level, channel, series_id)
JOIN pools USING (level, channel, series_id)
JOIN historical_roas USING (level, channel, series_id)
LEFT JOIN earliest USING (level, channel, series_id)
