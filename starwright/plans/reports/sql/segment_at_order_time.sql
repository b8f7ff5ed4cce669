-- Each fact row with the segment and country of the customer version that it points to.
SELECT order_item_id, order_id, customer_id, segment AS segment_at_order_time, country AS country_at_order_time
FROM fact_orders JOIN dim_customer USING (customer_sk)
