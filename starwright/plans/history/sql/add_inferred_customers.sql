-- The placeholder version of each customer who ordered before any stored version began.
WITH firsts AS (SELECT customer_id, min(effective_from) AS first_stored FROM dim_customer GROUP BY ALL)
SELECT NULL::BIGINT AS customer_sk, customer_id, COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
       DATE '2015-01-01' AS effective_from, first_stored - 1 AS effective_to, first_stored IS NULL AS is_current,
       count(*) OVER (PARTITION BY customer_id) AS early_lines
FROM (SELECT DISTINCT * FROM stg_orders) LEFT JOIN firsts USING (customer_id)
WHERE customer_id IS NOT NULL AND order_date_dateorders >= DATE '2015-01-01'
  AND coalesce(first_stored > order_date_dateorders::DATE, true)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date_dateorders, order_item_id) = 1
