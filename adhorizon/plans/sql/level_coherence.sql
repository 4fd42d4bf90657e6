-- Each channel's point total beside the sums over its types and campaigns.
SELECT
    channel, forecast_period_days,
    sum(point_total) FILTER (level = 'channel') AS channel_total,
    sum(point_total) FILTER (level = 'campaign_type') AS types_total,
    sum(point_total) FILTER (level = 'campaign') AS campaigns_total,
    coalesce(
        sum(point_total) FILTER (level = 'campaign' AND last_date + forecast_period_days <= channel_date), 0
    ) AS ended_campaigns_total,
    if(channel_total >= 0.01, types_total / channel_total, NULL) AS types_ratio,
    if(channel_total >= 0.01, campaigns_total / channel_total, NULL) AS campaigns_ratio
FROM point_totals
JOIN (SELECT channel, max(date) AS channel_date FROM facts GROUP BY channel) USING (channel)
GROUP BY channel, forecast_period_days
