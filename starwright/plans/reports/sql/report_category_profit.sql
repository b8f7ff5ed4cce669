-- Categories of current product versions ranked by total profit.
WITH mart AS (
    SELECT category_name, department_name, sum(profit)::DECIMAL(22, 2) AS total_profit,
           avg(profit)::DECIMAL(38, 10)::DECIMAL(22, 2) AS avg_profit_per_order,
           (100 * avg(profit_ratio))::DECIMAL(38, 10)::DECIMAL(18, 1) AS avg_margin_pct
    FROM fact_orders JOIN dim_product USING (product_sk)
    WHERE is_current
    GROUP BY ALL
)
SELECT *, if(total_profit IS NULL, NULL, rank() OVER (ORDER BY total_profit DESC NULLS LAST)) AS profit_rank FROM mart
