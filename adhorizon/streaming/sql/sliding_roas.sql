-- Seven-day totals per channel and type, one window starting every day.
SELECT
    channel, campaign_type, window_start, window_start + 6 AS window_end,
    count(*) AS n_rows, sum(spend) AS spend, sum(revenue) AS revenue,
    coalesce(sum(revenue) / nullif(sum(spend), 0), 0) AS roas
FROM (SELECT *, date - unnest(range(7))::INT AS window_start FROM cleaned_rows)
GROUP BY channel, campaign_type, window_start
