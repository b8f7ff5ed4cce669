-- One open version per product, from the latest line.
SELECT NULL::BIGINT AS product_sk, product_card_id AS product_id, product_name, category_name, department_name,
       TRY_CAST(product_price::VARCHAR AS DECIMAL(10, 2)) AS product_price,
       DATE '2015-01-01' AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM stg_orders
WHERE product_card_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_card_id ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
