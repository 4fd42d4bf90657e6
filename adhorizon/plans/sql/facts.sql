-- One fact per date, channel and campaign.
SELECT
    date, campaign_id, channel,
    sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks, sum(impressions) AS impressions,
    sum(conversions) AS conversions, sum(daily_budget) AS daily_budget,
    arg_min(campaign_name, row_id) AS campaign_name, arg_min(campaign_type, row_id) AS campaign_type
FROM cleaned_rows
GROUP BY ALL
