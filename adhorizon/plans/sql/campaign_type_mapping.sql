-- Each platform label with its common type and its share of the channel's spend.
WITH labelled AS (
    SELECT
        channel, coalesce(raw_type, '(none)') AS raw_type, campaign_type,
        count(*) AS n_rows, count(DISTINCT campaign_id) AS n_campaigns, sum(spend) AS spend
    FROM cleaned_rows
    GROUP BY ALL
)
SELECT *, coalesce(spend / nullif(sum(spend) OVER (PARTITION BY channel), 0), 0) AS spend_share FROM labelled
