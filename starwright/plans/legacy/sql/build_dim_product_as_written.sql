-- One open version per staged variant of a product, told apart before the price is rounded.
SELECT NULL::BIGINT AS product_sk, product_card_id AS product_id, product_name, category_name, department_name,
       TRY_CAST(s.product_price::VARCHAR AS DECIMAL(10, 2)) AS product_price,
       DATE '2015-01-01' AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM stg_orders s
WHERE product_card_id IS NOT NULL
GROUP BY product_card_id, product_name, category_name, department_name, s.product_price
