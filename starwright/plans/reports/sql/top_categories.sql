-- The leading categories by total profit and by mean profit.
WITH categories AS (
    SELECT category_name, count(*) AS fact_rows, sum(profit)::DECIMAL(22, 2) AS total,
           avg(profit)::DECIMAL(38, 10)::DECIMAL(22, 2) AS average
    FROM fact_orders JOIN dim_product USING (product_sk)
    WHERE is_current AND category_name IS NOT NULL AND profit IS NOT NULL
    GROUP BY ALL
)
SELECT 'total_profit' AS measure, category_name, total AS amount, fact_rows
FROM categories WHERE total = (SELECT max(total) FROM categories)
UNION ALL
SELECT 'avg_profit_per_order', category_name, average, fact_rows
FROM categories WHERE average = (SELECT max(average) FROM categories)
