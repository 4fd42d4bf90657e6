-- Each series' range of daily ROAS over its days with spend.
SELECT
    level, channel, series_id, count(roas) AS n_spend_days,
    coalesce(if(n_spend_days >= 3, quantile_cont(roas, 0.1), 0.7 * avg(roas)), 0) AS hist_roas_p10,
    coalesce(if(n_spend_days >= 3, quantile_cont(roas, 0.5), avg(roas)), 0) AS hist_roas_p50,
    coalesce(if(n_spend_days >= 3, quantile_cont(roas, 0.9), 1.3 * avg(roas)), 0) AS hist_roas_p90
FROM (SELECT *, revenue / nullif(spend, 0) AS roas FROM series_daily)
GROUP BY level, channel, series_id
