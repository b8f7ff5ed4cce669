-- The current versions whose name is not the one on their customer's latest staged line.
WITH names AS (
    SELECT customer_id, customer_fname || ' ' || customer_lname AS new_name FROM stg_orders
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
)
SELECT customer_sk, customer_id, customer_name AS old_name, new_name
FROM dim_customer JOIN names USING (customer_id)
WHERE is_current AND new_name IS NOT NULL AND new_name IS DISTINCT FROM customer_name
