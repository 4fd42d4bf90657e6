-- Each series' least-squares line and its label.
SELECT
    level, channel, series_id, count(*) AS n_obs, avg(revenue) AS revenue_mean,
    if(n_obs > 1, stddev_samp(revenue), 0) AS revenue_std,
    if(n_obs > 1, regr_intercept(revenue, t), revenue_mean) AS intercept,
    if(n_obs > 1, regr_slope(revenue, t), 0) AS trend_slope,
    trend_slope / greatest(revenue_mean, 1e-6) AS relative_slope,
    CASE
        WHEN revenue_mean = 0 THEN 'flat'
        WHEN relative_slope > 0.01 THEN 'rising'
        WHEN relative_slope < -0.01 THEN 'declining'
        ELSE 'stable'
    END AS trend
FROM series_daily
GROUP BY level, channel, series_id
