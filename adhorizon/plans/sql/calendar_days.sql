-- Calendar features of every date with a fact.
SELECT
    date,
    (isodow(date) - 1)::INT AS day_of_week,
    month(date)::INT AS month,
    week(date)::INT AS week_of_year,
    quarter(date)::INT AS quarter,
    (isodow(date) >= 6)::INT AS is_weekend,
    sin(2 * pi() * day_of_week / 7) AS dow_sin,
    cos(2 * pi() * day_of_week / 7) AS dow_cos,
    sin(2 * pi() * month / 12) AS month_sin,
    cos(2 * pi() * month / 12) AS month_cos,
    sin(2 * pi() * week_of_year / 52) AS woy_sin,
    cos(2 * pi() * week_of_year / 52) AS woy_cos
FROM (SELECT DISTINCT date FROM facts)
