-- What merging the staged lines would do to each customer.
WITH source AS (
    SELECT customer_id, customer_fname || ' ' || customer_lname AS customer_name,
           COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
           if(isfinite(customer_zipcode), regexp_replace((customer_zipcode + 0)::VARCHAR, '\.0$', ''), NULL) AS zipcode
    FROM stg_orders
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
),
stored AS (
    FROM dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC, customer_sk DESC) = 1
),
compared AS (
    SELECT customer_id, customer_sk,
           concat_ws(',', if(s.segment IS DISTINCT FROM v.segment, 'segment', NULL),
                          if(s.city IS DISTINCT FROM v.city, 'city', NULL),
                          if(s.state IS DISTINCT FROM v.state, 'state', NULL),
                          if(s.country IS DISTINCT FROM v.country, 'country', NULL),
                          if(s.zipcode IS DISTINCT FROM v.zipcode, 'zipcode', NULL)) AS differences,
           CASE WHEN s.customer_id IS NULL THEN 'absent'
                WHEN v.customer_id IS NULL THEN 'new'
                WHEN differences != '' THEN 'changed'
                WHEN s.customer_name IS DISTINCT FROM v.customer_name THEN 'name_only'
                ELSE 'unchanged' END AS change_type
    FROM source s FULL JOIN stored v USING (customer_id)
)
SELECT customer_id, customer_sk, change_type, if(change_type = 'changed', differences, NULL) AS changed_columns
FROM compared
