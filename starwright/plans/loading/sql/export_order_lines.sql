-- Every fact row with the main attributes of the dimension rows that its keys name.
SELECT order_item_id, order_id,
       if(date_id BETWEEN 10000101 AND 99991231,
          TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)), NULL) AS order_day,
       customer_id, segment AS customer_segment, country AS customer_country,
       product_id, product_name, category_name, department_name, product_price,
       order_city, order_country, order_region, market,
       shipping_mode, delivery_status, days_for_shipping_real - days_for_shipment_scheduled AS delay_days,
       quantity, sales, profit, late_delivery_risk, order_status
FROM fact_orders
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_geography USING (geography_id)
LEFT JOIN dim_shipping USING (shipping_id)
