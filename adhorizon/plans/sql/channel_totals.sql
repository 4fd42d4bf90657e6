-- Totals and ratios per date and channel.
SELECT
    date, channel,
    sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks, sum(impressions) AS impressions,
    sum(conversions) AS conversions, sum(daily_budget) AS daily_budget,
    count(DISTINCT campaign_id) AS n_campaigns,
    coalesce(sum(revenue) / nullif(sum(spend), 0), 0) AS roas,
    coalesce(sum(spend) / nullif(sum(daily_budget), 0), 0) AS budget_util
FROM cleaned_rows
GROUP BY date, channel
