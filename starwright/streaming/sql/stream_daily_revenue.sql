-- Lines, distinct orders, revenue and profit by order day and market.
SELECT order_date_dateorders::DATE AS order_day, market, count(*) AS lines, count(DISTINCT order_id) AS total_orders,
       sum(TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_revenue,
       sum(TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_profit
FROM (SELECT DISTINCT * FROM stg_orders)
WHERE order_date_dateorders IS NOT NULL
GROUP BY ALL
