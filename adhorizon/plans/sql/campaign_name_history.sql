-- Runs of successive facts with one name and type.
WITH runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY channel, campaign_id ORDER BY date)
        - row_number() OVER (PARTITION BY channel, campaign_id, campaign_name, campaign_type ORDER BY date) AS run
    FROM facts
)
SELECT
    channel, campaign_id, (row_number() OVER in_order)::INT AS version, campaign_name, campaign_type,
    min(date) AS valid_from, lead(min(date)) OVER in_order - 1 AS valid_to, count(*) AS n_days, sum(revenue) AS revenue
FROM runs
GROUP BY channel, campaign_id, campaign_name, campaign_type, run
WINDOW in_order AS (PARTITION BY channel, campaign_id ORDER BY min(date))
