-- Stretches of spending in which no two report dates are more than a week apart.
WITH stepped AS (
    SELECT *, date - lag(date) OVER (PARTITION BY channel, campaign_id ORDER BY date) AS step
    FROM cleaned_rows
    WHERE spend > 0
),
numbered AS (
    SELECT *, count(*) FILTER (step > 7) OVER (PARTITION BY channel, campaign_id ORDER BY date) AS flight FROM stepped
)
SELECT
    channel, campaign_id, min(date) AS start_date, max(date) AS end_date,
    count(*) AS n_rows, sum(spend) AS spend, sum(revenue) AS revenue
FROM numbered
GROUP BY channel, campaign_id, flight
