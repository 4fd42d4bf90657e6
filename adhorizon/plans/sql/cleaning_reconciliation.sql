-- Raw rows and revenue against the facts, per channel.
WITH before AS (
    SELECT
        channel,
        count(*) AS n_raw,
        count(date) AS n_cleaned,
        coalesce(sum(revenue) FILTER (isfinite(revenue)), 0) AS raw_revenue,
        coalesce(sum(revenue) FILTER (isfinite(revenue) AND date IS NULL), 0) AS dropped_revenue,
        coalesce(sum(-revenue) FILTER (isfinite(revenue) AND revenue < 0 AND date IS NOT NULL), 0) AS clamped_revenue
    FROM raw_rows
    GROUP BY ALL
),
after AS (
    SELECT channel, count(*) AS n_facts, sum(revenue) AS revenue FROM facts GROUP BY ALL
)
SELECT
    channel, n_raw AS raw_rows, n_raw - n_cleaned AS dropped_rows, n_cleaned - coalesce(n_facts, 0) AS merged_rows,
    coalesce(n_facts, 0) AS fact_rows, raw_revenue, dropped_revenue, clamped_revenue,
    coalesce(revenue, 0) AS fact_revenue
FROM before
LEFT JOIN after USING (channel)
