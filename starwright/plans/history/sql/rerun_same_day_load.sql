-- Two batches of 2018-07-15 as a single merge, in which the second batch goes before the first.
WITH source AS (
    SELECT product_card_id AS product_id, product_name, category_name, department_name,
           TRY_CAST(product_price::VARCHAR AS DECIMAL(10, 2)) AS product_price
    FROM (FROM stg_orders UNION ALL BY NAME FROM stg_order_updates WHERE load_date = DATE '2018-07-15')
    WHERE product_card_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_card_id
        ORDER BY load_date NULLS LAST, order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
),
compared AS (
    SELECT product_sk, product_id,
           (v.product_name, v.category_name, v.department_name, v.product_price)
           IS DISTINCT FROM (s.product_name, s.category_name, s.department_name, s.product_price) AS differs
    FROM dim_product v JOIN source s USING (product_id)
    WHERE is_current
)
SELECT v.* REPLACE (if(differs, DATE '2018-07-14', effective_to) AS effective_to,
                    if(differs, false, is_current) AS is_current)
FROM dim_product v LEFT JOIN compared USING (product_sk)
UNION ALL
SELECT NULL, *, DATE '2018-07-15', NULL, true FROM source
WHERE product_id NOT IN (SELECT product_id FROM compared WHERE NOT differs)
