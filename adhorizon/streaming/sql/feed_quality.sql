-- Flawed rows per channel and day of arrival.
WITH checked AS (
    SELECT
        *,
        date IS NOT NULL AS dated,
        list_bool_or(list_transform(
            [spend, revenue, clicks, impressions, conversions, daily_budget], lambda x: isfinite(x) AND x < 0
        )) AS negative,
        isfinite(revenue) AND revenue > 0 AND (isfinite(spend) AND spend > 0) IS NOT TRUE AS credit
    FROM raw_rows
)
SELECT
    channel, received_at::DATE AS received_date, count(*) AS n_rows,
    count(*) FILTER (NOT dated) AS bad_date_rows,
    count(*) FILTER (dated AND campaign_id IS NULL) AS missing_id_rows,
    count(*) FILTER (dated AND negative) AS negative_rows,
    count(*) FILTER (dated AND credit) AS revenue_without_spend_rows,
    count(*) FILTER (received_at::DATE > date + 1) AS late_rows
FROM checked
GROUP BY ALL
