-- Days more than three deviations from their series' mean residual.
SELECT
    level, channel, series_id, date, revenue, fitted, residual,
    (residual - avg(residual) OVER series) / stddev_samp(residual) OVER series AS z_score,
    if(z_score > 0, 'spike', 'drop') AS direction
FROM fit_residuals
WINDOW series AS (PARTITION BY level, channel, series_id)
QUALIFY count(*) OVER series >= 28 AND stddev_samp(residual) OVER series > 0.01 AND abs(z_score) > 3
