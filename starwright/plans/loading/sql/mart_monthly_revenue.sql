-- Distinct orders, revenue, profit and unweighted margin by month and market.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders WHERE date_id BETWEEN 10000101 AND 99991231
)
SELECT year(d)::INT AS year, month(d)::INT AS month, monthname(d) AS month_name, market,
       count(DISTINCT order_id) AS total_orders,
       sum(sales)::DECIMAL(22, 2) AS total_revenue,
       sum(profit)::DECIMAL(22, 2) AS total_profit,
       (100 * avg(profit_ratio))::DECIMAL(38, 10)::DECIMAL(18, 1) AS avg_margin_pct
FROM facts JOIN dim_geography USING (geography_id)
WHERE d IS NOT NULL
GROUP BY ALL
