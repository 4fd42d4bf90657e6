-- Facts merged from several rows, with and without exact repeats.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY date, channel, campaign_id, campaign_name, campaign_type,
                spend, revenue, clicks, impressions, conversions, daily_budget
        ) = 1 AS is_first
    FROM cleaned_rows
)
SELECT
    date, channel, campaign_id, count(*) AS n_rows, count(*) FILTER (is_first) AS n_distinct_rows,
    sum(spend) AS spend, sum(revenue) AS revenue, sum(daily_budget) AS daily_budget,
    sum(spend) FILTER (is_first) AS distinct_spend, sum(revenue) FILTER (is_first) AS distinct_revenue,
    max(daily_budget) AS max_budget
FROM numbered
GROUP BY date, channel, campaign_id
HAVING count(*) > 1
