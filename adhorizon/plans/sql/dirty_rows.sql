-- The raw rows with at least one problem.
WITH checked AS (
    SELECT
        channel, row_id, raw_date,
        list_sort(list_distinct(
            [
                if(date IS NULL, 'bad_date', NULL),
                if(campaign_id IS NULL, 'missing_id', NULL),
                if(coalesce(campaign_name, '') = '', 'missing_name', NULL)
            ] || list_transform(
                [spend, revenue, clicks, impressions, if(channel = 'Meta Ads', 0, conversions), daily_budget],
                lambda amount, i:
                    CASE
                        WHEN amount IS NULL THEN 'missing_'
                        WHEN NOT isfinite(amount) THEN 'invalid_'
                        WHEN amount < 0 THEN 'negative_'
                    END || ['spend', 'revenue', 'clicks', 'impressions', 'conversions', 'daily_budget'][i]
            )
        )) AS problems,
        date IS NULL AS dropped
    FROM raw_rows
)
SELECT * FROM checked WHERE len(problems) > 0
