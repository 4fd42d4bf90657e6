-- The facts with the number of rows merged into each and the day on which the last arrived.
SELECT facts.*, n_rows, last_received_date
FROM facts
JOIN (
    SELECT date, channel, campaign_id, count(*) AS n_rows, max(received_at)::DATE AS last_received_date
    FROM cleaned_rows
    GROUP BY ALL
) USING (date, channel, campaign_id)
