-- The staged lines that not exactly one customer version and one product version cover.
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM dim_customer v WHERE v.customer_id = l.customer_id
            AND d BETWEEN effective_from AND coalesce(effective_to, d)) AS customer_versions,
           (SELECT count(*) FROM dim_product WHERE product_id = product_card_id
            AND d BETWEEN effective_from AND coalesce(effective_to, d)) AS product_versions
    FROM (SELECT DISTINCT order_item_id, customer_id, product_card_id, order_date_dateorders::DATE AS d
          FROM stg_orders) l
)
SELECT order_item_id, customer_versions, product_versions,
       CASE WHEN d IS NULL THEN 'no_order_date'
            WHEN customer_id IS NULL THEN 'no_customer_id'
            WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'unknown_customer'
            WHEN customer_versions = 0 THEN 'no_customer_version'
            WHEN product_card_id IS NULL THEN 'no_product_id'
            WHEN product_card_id NOT IN (SELECT product_id FROM dim_product) THEN 'unknown_product'
            WHEN product_versions = 0 THEN 'no_product_version'
            ELSE 'multiplied' END AS reason
FROM counted
WHERE customer_versions != 1 OR product_versions != 1
