-- The staged lines rolled up to whole orders.
SELECT order_id,
       first(customer_id ORDER BY order_item_id) AS customer_id,
       first(market ORDER BY order_item_id) AS market,
       min(order_date_dateorders) AS ordered_at,
       count(*) AS lines,
       count(DISTINCT product_card_id) AS products,
       sum(TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_sales,
       sum(TRY_CAST(order_item_discount::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_discount,
       sum(TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_profit,
       coalesce(bool_or(late_delivery_risk = 1), false) AS is_late,
       coalesce(bool_or(order_status = 'SUSPECTED_FRAUD'), false) AS is_suspected
FROM (SELECT DISTINCT * FROM stg_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id
