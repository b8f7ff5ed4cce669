-- The product history after every staged variant, with its unrounded price, was merged on 2018-07-01.
WITH variants AS (
    SELECT DISTINCT product_card_id AS product_id, product_name, category_name, department_name, product_price AS price
    FROM stg_orders
    WHERE product_card_id IS NOT NULL
),
compared AS (
    SELECT product_sk,
           bool_or((v.product_name, v.category_name, v.department_name, v.product_price::DOUBLE)
                   IS DISTINCT FROM (s.product_name, s.category_name, s.department_name, price)) AS differs
    FROM dim_product v JOIN variants s USING (product_id)
    WHERE is_current
    GROUP BY ALL
),
stored AS (
    SELECT v.* REPLACE (if(differs, DATE '2018-06-30', effective_to) AS effective_to,
                        if(differs, false, is_current) AS is_current)
    FROM dim_product v LEFT JOIN compared USING (product_sk)
)
FROM stored
UNION ALL
SELECT NULL, * REPLACE (TRY_CAST(price::VARCHAR AS DECIMAL(10, 2)) AS price), DATE '2018-07-01', NULL, true
FROM variants
ANTI JOIN (SELECT *, product_price::DOUBLE AS price FROM stored WHERE is_current)
USING (product_id, product_name, category_name, department_name, price)
