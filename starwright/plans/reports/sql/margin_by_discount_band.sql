-- Margin and loss-making lines per department and band of discount.
SELECT department_name,
       CASE WHEN discount_rate > 0.15 THEN 'high' WHEN discount_rate > 0.05 THEN 'medium'
            WHEN discount_rate > 0 THEN 'low' WHEN discount_rate <= 0 THEN 'none' ELSE 'unknown' END AS band,
       count(*) AS fact_rows, count(*) FILTER (profit < 0) AS loss_rows,
       sum(sales)::DECIMAL(22, 2) AS total_revenue, sum(profit)::DECIMAL(22, 2) AS total_profit,
       (100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10)::DECIMAL(18, 1) AS margin_pct
FROM fact_orders JOIN dim_product USING (product_sk)
WHERE sales IS NOT NULL AND profit IS NOT NULL
GROUP BY ALL
