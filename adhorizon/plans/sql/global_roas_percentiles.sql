-- Percentiles of the portfolio's daily ROAS.
SELECT
    count(*) AS n_days,
    if(n_days >= 3, quantile_cont(roas, 0.1), 0) AS global_roas_p10,
    if(n_days >= 3, quantile_cont(roas, 0.5), 0) AS global_roas_p50,
    if(n_days >= 3, quantile_cont(roas, 0.9), 0) AS global_roas_p90
FROM (SELECT sum(revenue) / sum(spend) AS roas FROM facts GROUP BY date HAVING sum(spend) > 0)
