-- Sizes, dates and warning counts of the facts.
SELECT
    count(*) AS row_count,
    count(DISTINCT campaign_name) AS campaign_count,
    count(DISTINCT channel) AS channel_count,
    min(date) AS date_min,
    max(date) AS date_max,
    (max(date) - min(date) + 1)::INT AS span_days,
    count(DISTINCT campaign_name) FILTER (daily_budget = 0) AS zero_budget_campaigns,
    count(*) FILTER (revenue > 0 AND spend = 0) AS revenue_without_spend_rows,
    list_filter(
        ['Bing Ads', 'Google Ads', 'Meta Ads'],
        lambda name: NOT list_contains(coalesce(list(DISTINCT channel), []), name)
    ) AS missing_channels,
    (sign(zero_budget_campaigns) + sign(revenue_without_spend_rows) + 3 - channel_count)::INT AS n_warnings
FROM facts
