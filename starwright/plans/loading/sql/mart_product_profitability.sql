-- Profit, revenue and unweighted margin by category and department, for current product versions.
SELECT category_name, department_name, count(*) AS total_orders,
       sum(profit)::DECIMAL(22, 2) AS total_profit,
       avg(profit)::DECIMAL(38, 10)::DECIMAL(22, 2) AS avg_profit_per_order,
       sum(sales)::DECIMAL(22, 2) AS total_revenue,
       (100 * avg(profit_ratio))::DECIMAL(38, 10)::DECIMAL(18, 1) AS avg_margin_pct
FROM fact_orders JOIN dim_product USING (product_sk)
WHERE is_current
GROUP BY ALL
