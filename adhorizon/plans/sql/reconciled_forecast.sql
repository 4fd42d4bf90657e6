-- Each channel's 30-day point total, shared among the campaigns that spent in the last week.
-- The last day with spend stands for today, so this holds for facts without stray later dates.
SELECT
    own.channel, own.series_id AS campaign_id, forecast_period_days, own.point_total,
    coalesce(own.point_total / nullif(sum(own.point_total) OVER running, 0), 1 / count(*) OVER running) AS share,
    share * whole.point_total AS reconciled_total,
    if(own.series_id = 'Unknown', 'unallocated', 'planned') AS status
FROM point_totals AS own
JOIN point_totals AS whole USING (channel, forecast_period_days)
WHERE forecast_period_days = 30 AND own.level = 'campaign' AND whole.level = 'channel'
    AND (own.channel, own.series_id) IN (
        SELECT (channel, campaign_id) FROM facts
        WHERE spend > 0 AND date >= (SELECT max(date) - 7 FROM facts WHERE spend > 0)
    )
WINDOW running AS (PARTITION BY own.channel)
