-- The product history after every load. A current version ends before the first later load that differs from it.
WITH source AS (
    SELECT product_card_id AS product_id, product_name, category_name, department_name,
           TRY_CAST(product_price::VARCHAR AS DECIMAL(10, 2)) AS product_price, load_date
    FROM stg_order_updates
    WHERE product_card_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_card_id, load_date ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
),
states AS (
    SELECT *, (product_name, category_name, department_name, product_price) AS tracked,
           lag(tracked) OVER (PARTITION BY product_id ORDER BY load_date) AS tracked_before
    FROM source
),
stored AS (SELECT *, (product_name, category_name, department_name, product_price) AS tracked FROM dim_product),
versions AS (
    FROM stored
    UNION ALL BY NAME
    SELECT *, load_date AS effective_from, true AS is_current FROM states s
    WHERE tracked IS DISTINCT FROM tracked_before
      AND NOT (tracked_before IS NULL AND EXISTS (
          FROM stored v
          WHERE v.is_current AND v.product_id = s.product_id AND v.tracked IS NOT DISTINCT FROM s.tracked))
),
closed AS (
    SELECT v.*,
           (SELECT min(s.load_date) FROM states s
            WHERE v.is_current AND s.product_id = v.product_id AND s.tracked IS DISTINCT FROM v.tracked
              AND coalesce(s.load_date > v.load_date, true)) AS closed_on
    FROM versions v
)
SELECT product_sk, product_id, product_name, category_name, department_name, product_price, effective_from,
       coalesce(closed_on - 1, effective_to) AS effective_to, is_current AND closed_on IS NULL AS is_current
FROM closed
