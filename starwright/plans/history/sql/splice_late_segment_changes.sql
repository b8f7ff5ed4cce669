-- Each stored version cut into the runs of days with one observed segment.
WITH observations AS (
    SELECT customer_id, order_date_dateorders::DATE AS d, customer_segment FROM stg_orders
    WHERE customer_segment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, d ORDER BY order_date_dateorders DESC, order_item_id DESC) = 1
),
observed AS (
    SELECT customer_sk, d, customer_segment AS segment
    FROM dim_customer JOIN observations USING (customer_id)
    WHERE d BETWEEN effective_from AND coalesce(effective_to, d)
),
daily AS (
    FROM observed
    UNION ALL
    SELECT customer_sk, effective_from, segment FROM dim_customer v
    WHERE NOT EXISTS (FROM observed o WHERE o.customer_sk = v.customer_sk AND d = effective_from)
),
pieces AS (
    FROM daily
    WINDOW by_day AS (PARTITION BY customer_sk ORDER BY d)
    QUALIFY lag(d) OVER by_day IS NULL OR segment IS DISTINCT FROM lag(segment) OVER by_day
)
SELECT customer_sk AS source_sk, customer_id, pieces.segment, d AS effective_from,
       coalesce(lead(d) OVER by_day - 1, effective_to) AS effective_to,
       is_current AND lead(d) OVER by_day IS NULL AS is_current
FROM pieces JOIN dim_customer USING (customer_sk)
WINDOW by_day AS (PARTITION BY customer_sk ORDER BY d)
