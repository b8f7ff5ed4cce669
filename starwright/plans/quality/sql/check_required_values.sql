-- The nulls in each column that must be filled.
WITH filled AS (
    UNPIVOT (
        SELECT 'stg_orders' AS table_name, count(*) AS total_rows,
               count(COLUMNS(['order_item_id', 'customer_id', 'product_card_id', 'order_date_dateorders']))
        FROM stg_orders
        UNION ALL BY NAME
        SELECT 'dim_customer' AS table_name, count(*) AS total_rows,
               count(COLUMNS(['customer_id', 'effective_from', 'is_current']))
        FROM dim_customer
        UNION ALL BY NAME
        SELECT 'dim_product' AS table_name, count(*) AS total_rows,
               count(COLUMNS(['product_id', 'effective_from', 'is_current']))
        FROM dim_product
        UNION ALL BY NAME
        SELECT 'fact_orders' AS table_name, count(*) AS total_rows,
               count(COLUMNS(['customer_sk', 'product_sk', 'date_id', 'geography_id', 'shipping_id']))
        FROM fact_orders
    ) ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME column_name VALUE filled_rows
)
SELECT table_name, column_name, total_rows, total_rows - filled_rows AS null_rows, null_rows = 0 AS passed FROM filled
