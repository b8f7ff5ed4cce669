-- One version per run of equal daily states of a product.
WITH daily AS (
    SELECT product_card_id AS product_id, product_name, category_name, department_name,
           TRY_CAST(product_price::VARCHAR AS DECIMAL(10, 2)) AS product_price, order_date_dateorders::DATE AS d
    FROM stg_orders
    WHERE product_card_id IS NOT NULL AND order_date_dateorders >= DATE '2015-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY product_card_id, d ORDER BY order_date_dateorders DESC, order_item_id DESC) = 1
),
runs AS (
    SELECT *, (product_name, category_name, department_name, product_price) AS tracked FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY d)
)
SELECT NULL::BIGINT AS product_sk, * EXCLUDE (d, tracked),
       if(lag(d) OVER by_day IS NULL, DATE '2015-01-01', d) AS effective_from,
       lead(d) OVER by_day - 1 AS effective_to,
       lead(d) OVER by_day IS NULL AS is_current
FROM runs
WINDOW by_day AS (PARTITION BY product_id ORDER BY d)
