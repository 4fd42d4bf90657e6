-- Spend against budget per campaign and month.
SELECT
    channel, campaign_id, date_trunc('month', date)::DATE AS month,
    count(*) AS n_days,
    count(*) FILTER (daily_budget > 0) AS budgeted_days,
    count(*) FILTER (daily_budget > 0 AND spend - daily_budget > 0.001) AS over_budget_days,
    sum(daily_budget) AS budget,
    coalesce(sum(spend) FILTER (daily_budget > 0), 0) AS budgeted_spend,
    coalesce(sum(spend) FILTER (daily_budget = 0), 0) AS unbudgeted_spend,
    if(budget > 0, budgeted_spend / budget, 0) AS budget_util
FROM facts
GROUP BY channel, campaign_id, month
