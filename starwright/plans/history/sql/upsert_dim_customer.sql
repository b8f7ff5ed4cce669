-- The customer history after each customer's latest staged state was merged on 2018-07-01.
WITH source AS (
    SELECT customer_id, customer_fname || ' ' || customer_lname AS customer_name,
           COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
           if(isfinite(customer_zipcode), regexp_replace((customer_zipcode + 0)::VARCHAR, '\.0$', ''), NULL) AS zipcode
    FROM stg_orders
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
),
compared AS (
    SELECT customer_sk, customer_id,
           (v.segment, v.city, v.state, v.country, v.zipcode)
           IS DISTINCT FROM (s.segment, s.city, s.state, s.country, s.zipcode) AS differs
    FROM dim_customer v JOIN source s USING (customer_id)
    WHERE is_current
)
SELECT v.* REPLACE (if(differs, DATE '2018-06-30', effective_to) AS effective_to,
                    if(differs, false, is_current) AS is_current)
FROM dim_customer v LEFT JOIN compared USING (customer_sk)
UNION ALL
SELECT NULL, *, DATE '2018-07-01', NULL, true FROM source
WHERE customer_id NOT IN (SELECT customer_id FROM compared WHERE NOT differs)
