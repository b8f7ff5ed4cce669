-- The fact rows whose keys match, are null or lead nowhere.
WITH keys(key_column, value, is_known) AS (
    SELECT 'customer_sk', customer_sk, customer_sk IN (SELECT customer_sk FROM dim_customer) FROM fact_orders
    UNION ALL
    SELECT 'product_sk', product_sk, product_sk IN (SELECT product_sk FROM dim_product) FROM fact_orders
    UNION ALL
    SELECT 'geography_id', geography_id, geography_id IN (SELECT geography_id FROM dim_geography) FROM fact_orders
    UNION ALL
    SELECT 'shipping_id', shipping_id, shipping_id IN (SELECT shipping_id FROM dim_shipping) FROM fact_orders
    UNION ALL
    SELECT 'date_id', date_id,
           date_id BETWEEN 10000101 AND 99991231
           AND TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) IS NOT NULL
    FROM fact_orders
)
SELECT key_column, count(value) FILTER (is_known) AS matched_rows,
       count(keys.key_column) - count(value) AS null_rows,
       count(value) FILTER (NOT is_known) AS dangling_rows,
       count(DISTINCT value) FILTER (NOT is_known) AS dangling_keys,
       dangling_rows = 0 AS passed
FROM unnest(['customer_sk', 'product_sk', 'date_id', 'geography_id', 'shipping_id']) checks(key_column)
LEFT JOIN keys USING (key_column)
GROUP BY key_column
