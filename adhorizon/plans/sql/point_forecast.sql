-- Ninety days of expected revenue per series, with running totals.
WITH points AS (
    SELECT
        level, channel, series_id, day_ahead, last_date + day_ahead AS date,
        greatest(revenue_mean + trend_slope * (n_obs / 2 + day_ahead - 1), 0)
        * seasonal_dow[isodow(date)] AS point_revenue
    FROM (SELECT *, unnest(range(1, 91))::INT AS day_ahead FROM series_models)
)
SELECT *, sum(point_revenue) OVER (PARTITION BY level, channel, series_id ORDER BY day_ahead) AS point_total FROM points
