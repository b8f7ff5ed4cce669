-- What rolling back to the end of 2016-06-30 does to each stored version.
WITH judged AS (
    SELECT *, CASE WHEN effective_from > DATE '2016-06-30' THEN 'removed'
                   WHEN effective_to >= DATE '2016-06-30' THEN 'reopened'
                   ELSE 'kept' END AS action
    FROM dim_customer
)
SELECT customer_sk, customer_id, action, effective_from,
       if(action = 'reopened', NULL, effective_to) AS effective_to,
       if(action = 'reopened', true, is_current) AS is_current,
       (SELECT count(*) FROM fact_orders f WHERE f.customer_sk = judged.customer_sk) AS fact_rows
FROM judged
