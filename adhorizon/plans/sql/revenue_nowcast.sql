-- Each unsettled channel day, scaled by the share that settled days had received at the same age.
WITH arrival_days AS (
    SELECT day, day - lag(day, 2) OVER (ORDER BY day) < 7 AS is_regular
    FROM (SELECT DISTINCT received_at::DATE AS day FROM cleaned_rows)
),
today AS (
    SELECT coalesce(max(day) FILTER (is_regular), max(day)) AS as_of FROM arrival_days
),
aged AS (
    SELECT
        channel, date, revenue, received_at::DATE - date AS lag_days,
        (as_of - date)::INT AS age_days
    FROM cleaned_rows JOIN today ON greatest(date, received_at::DATE) <= as_of
),
unsettled AS (
    SELECT channel, date, age_days, sum(revenue) AS revenue FROM aged WHERE age_days < 90 GROUP BY ALL
),
measured AS (
    SELECT
        *,
        (
            SELECT sum(if(lag_days <= unsettled.age_days, aged.revenue, 0)) / nullif(sum(aged.revenue), 0)
            FROM aged
            WHERE aged.channel = unsettled.channel AND aged.age_days >= 90
        ) AS completeness
    FROM unsettled
)
SELECT *, revenue / nullif(completeness, 0) AS expected_revenue FROM measured
