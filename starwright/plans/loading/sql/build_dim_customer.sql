-- One open version per customer, from the latest line; an undated line counts as the latest.
SELECT NULL::BIGINT AS customer_sk, customer_id, customer_fname || ' ' || customer_lname AS customer_name,
       COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
       if(isfinite(customer_zipcode), regexp_replace((customer_zipcode + 0)::VARCHAR, '\.0$', ''), NULL) AS zipcode,
       DATE '2015-01-01' AS effective_from, NULL::DATE AS effective_to, true AS is_current
FROM stg_orders
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY order_date_dateorders DESC NULLS FIRST, order_item_id DESC) = 1
