-- Rows, dates and control totals of the four feature tables, per channel.
WITH stored AS (
    SELECT unnest(['channel_daily', 'feature_matrix']) AS table_name, channel, date, spend, revenue, revenue_lag1
    FROM channel_daily
    UNION ALL
    SELECT 'campaign_type_daily', channel, date, spend, revenue, revenue_lag1 FROM campaign_type_daily
    UNION ALL
    SELECT 'campaign_daily', channel, date, spend, revenue, revenue_lag1 FROM campaign_daily
)
SELECT
    table_name, channel, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    sum(spend) AS spend, sum(revenue) AS revenue, sum(revenue_lag1) AS revenue_lag1
FROM stored
GROUP BY ALL
