-- One calendar row per day on which a staged line was ordered.
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, year(d)::INT AS year, month(d)::INT AS month,
       monthname(d) AS month_name, quarter(d)::INT AS quarter, dayofweek(d)::INT AS day_of_week,
       dayname(d) AS day_name
FROM (SELECT DISTINCT order_date_dateorders::DATE AS d FROM stg_orders)
WHERE d IS NOT NULL
