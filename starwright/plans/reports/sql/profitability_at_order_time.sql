-- Profit by the category of the product version that each fact row points to.
SELECT category_name, department_name, count(*) AS fact_rows,
       count(*) FILTER (NOT is_current) AS closed_version_rows,
       sum(sales)::DECIMAL(22, 2) AS total_revenue,
       sum(profit)::DECIMAL(22, 2) AS total_profit,
       (100 * sum(profit) FILTER (sales IS NOT NULL) / nullif(sum(sales) FILTER (profit IS NOT NULL), 0))
           ::DECIMAL(38, 10)::DECIMAL(18, 1) AS weighted_margin_pct,
       coalesce(sum(quantity * (product_price - unit_price)::DECIMAL(22, 2)) FILTER (unit_price < product_price), 0)
           ::DECIMAL(32, 2) AS below_list_amount
FROM fact_orders JOIN dim_product USING (product_sk)
GROUP BY ALL
