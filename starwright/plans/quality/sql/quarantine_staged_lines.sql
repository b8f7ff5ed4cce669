-- The staged lines that break a rule, with all their reasons.
SELECT order_item_id,
       concat_ws(',',
           if(customer_id IS NULL, 'no_customer_id', NULL),
           if(product_card_id IS NULL, 'no_product_id', NULL),
           if(order_date_dateorders IS NULL, 'no_order_date', NULL),
           if(order_date_dateorders < DATE '2015-01-01', 'before_start', NULL),
           if(greatest(length(product_name), length(customer_fname || ' ' || customer_lname)) > 200
              OR greatest(length(customer_segment), length(customer_city), length(customer_state),
                          length(customer_country), length(category_name), length(department_name)) > 100
              OR greatest(length(order_status), length(type)) > 50, 'text_too_long', NULL),
           if(len([n FOR n IN [order_item_quantity, late_delivery_risk]
                   IF n IS NOT NULL AND TRY_CAST(n AS INT) IS NULL])
              + len([n FOR n IN [product_price, order_item_product_price, order_item_discount]
                     IF n IS NOT NULL AND TRY_CAST(n::VARCHAR AS DECIMAL(10, 2)) IS NULL])
              + len([n FOR n IN [order_item_total, sales, benefit_per_order, order_profit_per_order]
                     IF n IS NOT NULL AND TRY_CAST(n::VARCHAR AS DECIMAL(12, 2)) IS NULL])
              + len([n FOR n IN [order_item_discount_rate, order_item_profit_ratio]
                     IF n IS NOT NULL AND TRY_CAST(n::VARCHAR AS DECIMAL(6, 4)) IS NULL]) > 0,
              'number_out_of_range', NULL)) AS reasons,
       count(*) AS copies
FROM stg_orders
GROUP BY ALL
HAVING reasons != ''
