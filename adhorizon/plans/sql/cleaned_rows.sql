-- The raw rows that have a valid date, repaired but not merged.
SELECT
    date, channel, row_id, received_at, raw_type,
    coalesce(campaign_id::VARCHAR, 'Unknown') AS campaign_id,
    coalesce(replace(nullif(campaign_name, ''), '|', '-'), 'Unknown') AS campaign_name,
    CASE upper(if(channel = 'Meta Ads', 'social', raw_type))
        WHEN 'SEARCH' THEN 'Search'
        WHEN 'SHOPPING' THEN 'Shopping'
        WHEN 'DISPLAY' THEN 'Display'
        WHEN 'VIDEO' THEN 'Video'
        WHEN 'PERFORMANCE_MAX' THEN 'Performance Max'
        WHEN 'SOCIAL' THEN 'Social'
        ELSE 'Other'
    END AS campaign_type,
    if(isfinite(spend) AND spend > 0, spend, 0) AS spend,
    if(isfinite(revenue) AND revenue > 0, revenue, 0) AS revenue,
    if(isfinite(clicks) AND clicks > 0, clicks, 0) AS clicks,
    if(isfinite(impressions) AND impressions > 0, impressions, 0) AS impressions,
    if(isfinite(conversions) AND conversions > 0, conversions, 0) AS conversions,
    if(isfinite(daily_budget) AND daily_budget > 0, daily_budget, 0) AS daily_budget
FROM raw_rows
WHERE date IS NOT NULL
