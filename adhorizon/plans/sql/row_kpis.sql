-- Efficiency ratios of every fact.
SELECT
    date, channel, campaign_id,
    if(spend > 0, revenue / spend, 0) AS roas,
    if(clicks > 0, spend / clicks, 0) AS cpc,
    if(impressions > 0, 100 * clicks / impressions, 0) AS ctr,
    if(clicks > 0, 100 * conversions / clicks, 0) AS cvr
FROM facts
