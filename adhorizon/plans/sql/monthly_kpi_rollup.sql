-- Monthly totals and ratios by type, by channel and in all.
WITH totals AS (
    SELECT
        date_trunc('month', date)::DATE AS month, channel, campaign_type,
        sum(spend) AS spend, sum(revenue) AS revenue, sum(clicks) AS clicks, sum(impressions) AS impressions,
        count(DISTINCT (channel, campaign_id)) AS n_campaigns
    FROM facts
    GROUP BY month, ROLLUP (channel, campaign_type)
)
SELECT
    * REPLACE (coalesce(channel, 'ALL') AS channel, coalesce(campaign_type, 'ALL_TYPES') AS campaign_type),
    if(spend > 0, revenue / spend, 0) AS roas,
    if(clicks > 0, spend / clicks, 0) AS cpc,
    if(impressions > 0, 100 * clicks / impressions, 0) AS ctr
FROM totals
