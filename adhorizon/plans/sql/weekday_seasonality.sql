-- Seven weekday multipliers per series.
WITH seen AS (
    SELECT
        level, channel, series_id, isodow(date) - 1 AS day_of_week, count(*) AS n_seen,
        median(revenue / greatest(intercept + trend_slope * t, 1e-6)) AS ratio
    FROM series_daily
    JOIN series_trend USING (level, channel, series_id)
    GROUP BY ALL
),
clipped AS (
    SELECT
        level, channel, series_id, day_of_week::INT AS day_of_week, coalesce(n_seen, 0) AS n_days,
        least(greatest(coalesce(ratio, 1), 0.3), 3) AS clipped_ratio
    FROM (SELECT level, channel, series_id, unnest(range(7)) AS day_of_week FROM series_trend)
    LEFT JOIN seen USING (level, channel, series_id, day_of_week)
)
SELECT *, clipped_ratio / avg(clipped_ratio) OVER (PARTITION BY level, channel, series_id) AS multiplier FROM clipped
