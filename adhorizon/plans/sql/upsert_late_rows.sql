-- The facts that rows received from December 2026 on insert or add to.
WITH touched AS (
    SELECT
        date, channel, campaign_id,
        count(*) FILTER (received_at >= DATE '2026-12-01') AS n_new_rows,
        sum(spend) FILTER (received_at < DATE '2026-12-01') AS old_spend,
        sum(revenue) FILTER (received_at < DATE '2026-12-01') AS old_revenue
    FROM cleaned_rows
    GROUP BY ALL
)
SELECT facts.*, if(old_spend IS NULL, 'inserted', 'updated') AS action, n_new_rows, old_spend, old_revenue
FROM facts
JOIN touched USING (date, channel, campaign_id)
WHERE n_new_rows > 0
