-- Ids and keys against the range of a 32-bit integer.
WITH checked(table_name, column_name, ids) AS (
    SELECT 'stg_orders', unnest(['order_item_id', 'order_id', 'customer_id', 'product_card_id']),
           unnest([list(order_item_id), list(order_id), list(customer_id), list(product_card_id)]) FROM stg_orders
    UNION ALL SELECT 'dim_customer', unnest(['customer_sk', 'customer_id']),
                     unnest([list(customer_sk), list(customer_id)]) FROM dim_customer
    UNION ALL SELECT 'dim_product', unnest(['product_sk', 'product_id']),
                     unnest([list(product_sk), list(product_id)]) FROM dim_product
    UNION ALL SELECT 'dim_geography', 'geography_id', list(geography_id) FROM dim_geography
    UNION ALL SELECT 'dim_shipping', 'shipping_id', list(shipping_id) FROM dim_shipping
    UNION ALL SELECT 'fact_orders', unnest(['order_item_id', 'order_id']),
                     unnest([list(order_item_id), list(order_id)]) FROM fact_orders
),
judged AS (
    SELECT *, coalesce([id FOR id IN ids IF id NOT BETWEEN -2147483648 AND 2147483647], []) AS outside FROM checked
)
SELECT table_name, column_name, list_min(ids) AS min_value, list_max(ids) AS max_value,
       len(outside) AS rows_outside, len(list_distinct(outside)) AS values_outside,
       CASE WHEN max_value >= 2147483647 THEN 0
            WHEN max_value >= 1 THEN 2147483647 - max_value
            ELSE 2147483647 END AS headroom,
       rows_outside = 0 AS passed
FROM judged
