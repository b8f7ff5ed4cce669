-- What merging the staged lines would do to each product.
WITH source AS (
    SELECT product_card_id AS product_id, product_name, category_name, department_name,
           TRY_CAST(product_price::VARCHAR AS DECIMAL(10, 2)) AS product_price
    FROM stg_orders
    WHERE product_card_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_card_id ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
),
stored AS (
    FROM dim_product WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_from DESC, product_sk DESC) = 1
),
compared AS (
    SELECT product_id, product_sk,
           concat_ws(',', if(s.product_name IS DISTINCT FROM v.product_name, 'product_name', NULL),
                          if(s.category_name IS DISTINCT FROM v.category_name, 'category_name', NULL),
                          if(s.department_name IS DISTINCT FROM v.department_name, 'department_name', NULL),
                          if(s.product_price IS DISTINCT FROM v.product_price, 'product_price', NULL)) AS differences,
           CASE WHEN s.product_id IS NULL THEN 'absent' WHEN v.product_id IS NULL THEN 'new'
                WHEN differences != '' THEN 'changed' ELSE 'unchanged' END AS change_type
    FROM source s FULL JOIN stored v USING (product_id)
)
SELECT product_id, product_sk, change_type, if(change_type = 'changed', differences, NULL) AS changed_columns
FROM compared
