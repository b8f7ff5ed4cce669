-- One fact row per staged row and combination of matching dimension rows.
SELECT order_item_id, order_id, customer_sk, product_sk, strftime(d, '%Y%m%d')::INT AS date_id,
       geography_id, shipping_id,
       TRY_CAST(order_item_quantity AS INT) AS quantity,
       TRY_CAST(order_item_product_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
       TRY_CAST(order_item_discount::VARCHAR AS DECIMAL(10, 2)) AS discount_amount,
       TRY_CAST(order_item_discount_rate::VARCHAR AS DECIMAL(6, 4)) AS discount_rate,
       TRY_CAST(order_item_total::VARCHAR AS DECIMAL(12, 2)) AS line_total,
       TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)) AS sales,
       TRY_CAST(benefit_per_order::VARCHAR AS DECIMAL(12, 2)) AS benefit,
       TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)) AS profit,
       TRY_CAST(order_item_profit_ratio::VARCHAR AS DECIMAL(6, 4)) AS profit_ratio,
       TRY_CAST(late_delivery_risk AS INT) AS late_delivery_risk,
       order_status, type AS payment_type
FROM (SELECT *, product_card_id AS product_id, order_date_dateorders::DATE AS d FROM stg_orders)
JOIN dim_customer USING (customer_id)
JOIN dim_product USING (product_id)
LEFT JOIN dim_geography USING (order_city, order_country, order_region)
LEFT JOIN dim_shipping USING (shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real)
WHERE d BETWEEN dim_customer.effective_from AND coalesce(dim_customer.effective_to, d)
  AND d BETWEEN dim_product.effective_from AND coalesce(dim_product.effective_to, d)
