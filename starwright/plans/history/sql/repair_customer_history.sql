-- The customer history without inverted, same-day and unchanged versions, and with seamless intervals.
WITH daily AS (
    SELECT *, (segment, city, state, country, zipcode) AS tracked FROM dim_customer
    WHERE coalesce(effective_to >= effective_from, true)
    QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id, effective_from)
),
survivors AS (
    FROM daily QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY effective_from)
)
SELECT * EXCLUDE (effective_to, is_current, tracked),
       lead(effective_from) OVER by_day - 1 AS effective_to,
       lead(effective_from) OVER by_day IS NULL AS is_current
FROM survivors
WINDOW by_day AS (PARTITION BY customer_id ORDER BY effective_from)
