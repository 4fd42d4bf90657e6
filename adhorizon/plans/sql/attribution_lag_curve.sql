-- Revenue by the number of days between report date and arrival.
WITH lags AS (
    SELECT
        channel, (received_at::DATE - date)::INT AS lag_days, count(*) AS n_rows, sum(revenue) AS revenue,
        coalesce(sum(revenue) FILTER (spend = 0), 0) AS revenue_without_spend
    FROM cleaned_rows
    GROUP BY ALL
)
SELECT
    *,
    coalesce(
        sum(revenue) OVER (PARTITION BY channel ORDER BY lag_days)
        / nullif(sum(revenue) OVER (PARTITION BY channel), 0),
        0
    ) AS cumulative_share
FROM lags
