-- Monthly revenue and profit before and after the latest loads have restated the stored facts.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders WHERE date_id BETWEEN 10000101 AND 99991231
),
restated AS (
    SELECT order_item_id, load_date,
           TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)) AS new_sales,
           TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)) AS new_profit
    FROM stg_order_updates
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) = 1
)
SELECT year(d)::INT AS year, month(d)::INT AS month, market,
       sum(sales)::DECIMAL(22, 2) AS revenue_before,
       sum(profit)::DECIMAL(22, 2) AS profit_before,
       sum(if(load_date IS NULL, sales, new_sales))::DECIMAL(22, 2) AS total_revenue,
       sum(if(load_date IS NULL, profit, new_profit))::DECIMAL(22, 2) AS total_profit,
       count(load_date) AS restated_rows
FROM facts JOIN dim_geography USING (geography_id) LEFT JOIN restated USING (order_item_id)
WHERE d IS NOT NULL
GROUP BY ALL
