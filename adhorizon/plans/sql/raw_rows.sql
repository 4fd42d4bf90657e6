-- The three exports under role names. A measure is null where missing and NaN where unreadable.
WITH bing_numbers AS (
    SELECT
        * EXCLUDE (spend, revenue, daily_budget),
        CASE
            WHEN NOT regexp_full_match(
                COLUMNS('^(spend|revenue|daily_budget)$'), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
            ) THEN 'NaN'::DOUBLE
            ELSE TRY_CAST(COLUMNS('^(spend|revenue|daily_budget)$') AS DOUBLE)
        END AS "\1"
    FROM bing_stats
),
unified AS (
    SELECT
        'Google Ads' AS channel, row_id, received_at, segments_date AS raw_date, campaign_id, campaign_name,
        campaign_advertising_channel_type AS raw_type, metrics_cost_micros::DOUBLE / 1e6 AS spend,
        metrics_conversions_value AS revenue, metrics_clicks::DOUBLE AS clicks,
        metrics_impressions::DOUBLE AS impressions, metrics_conversions AS conversions,
        campaign_budget_amount AS daily_budget
    FROM google_stats
    UNION ALL
    SELECT
        'Bing Ads', row_id, received_at, time_period, campaign_id, campaign_name, campaign_type,
        spend, revenue, total_clicks, impressions, conversions, daily_budget
    FROM bing_numbers
    UNION ALL
    SELECT
        'Meta Ads', row_id, received_at, date_start, campaign_id, campaign_name, NULL,
        spend, conversion, link_clicks, impressions, conversion, daily_budget
    FROM meta_stats
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(raw_date, '\d{4}-\d{1,2}-\d{1,2}') AND raw_date NOT LIKE '0000%'
            THEN TRY_CAST(raw_date AS DATE)
    END AS date
FROM unified
