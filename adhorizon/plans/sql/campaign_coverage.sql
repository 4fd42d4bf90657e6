-- Gaps, staleness, missing budgets and late credits per campaign.
WITH stepped AS (
    SELECT *, date - lag(date) OVER (PARTITION BY channel, campaign_id ORDER BY date) AS step FROM facts
)
SELECT
    channel, campaign_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    max(date) - min(date) + 1 - count(*) AS missing_days,
    coalesce(max(step) - 1, 0)::INT AS longest_gap,
    (max(max(date)) OVER () - max(date))::INT AS days_stale,
    count(*) FILTER (daily_budget = 0) AS zero_budget_days,
    count(*) FILTER (revenue > 0 AND spend = 0) AS revenue_without_spend_days,
    coalesce(sum(revenue) FILTER (spend = 0), 0) AS revenue_without_spend
FROM stepped
GROUP BY channel, campaign_id
