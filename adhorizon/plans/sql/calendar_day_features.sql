-- Campaign features over calendar days, with zeros on the days without a fact.
WITH spine AS (
    SELECT channel, campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM facts
    GROUP BY channel, campaign_id
),
filled AS (
    SELECT
        channel, campaign_id, date, facts.spend IS NOT NULL AS observed,
        coalesce(facts.spend, 0) AS spend, coalesce(facts.revenue, 0) AS revenue
    FROM spine
    LEFT JOIN facts USING (channel, campaign_id, date)
)
SELECT
    *,
    avg(revenue) OVER last_7 AS revenue_mean_7d,
    avg(revenue) OVER last_14 AS revenue_mean_14d,
    avg(revenue) OVER last_28 AS revenue_mean_28d,
    coalesce(sum(revenue) OVER last_28 / nullif(sum(spend) OVER last_28, 0), 0) AS roas_28d,
    lag(revenue, 1, 0) OVER history AS revenue_lag_1d,
    lag(revenue, 7, 0) OVER history AS revenue_lag_7d,
    lag(revenue, 14, 0) OVER history AS revenue_lag_14d
FROM filled
WINDOW
    history AS (PARTITION BY channel, campaign_id ORDER BY date),
    last_7 AS (history ROWS 6 PRECEDING),
    last_14 AS (history ROWS 13 PRECEDING),
    last_28 AS (history ROWS 27 PRECEDING)
