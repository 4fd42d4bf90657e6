-- Indexed daily series at the three levels.
WITH members AS (
    SELECT
        unnest(['channel', 'campaign_type', 'campaign']) AS level,
        unnest(['ALL', campaign_type, campaign_id]) AS series_id,
        channel, date, revenue, spend
    FROM facts
)
SELECT
    level, channel, series_id, date,
    (row_number() OVER (PARTITION BY level, channel, series_id ORDER BY date) - 1)::INT AS t,
    sum(revenue) AS revenue, sum(spend) AS spend
FROM members
GROUP BY level, channel, series_id, date
