-- Customers' moves between segments per year.
WITH stays AS (
    FROM dim_customer
    WHERE coalesce(effective_to >= effective_from, true)
    WINDOW by_start AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk)
    QUALIFY row_number() OVER by_start = 1 OR segment IS DISTINCT FROM lag(segment) OVER by_start
),
moved AS (
    SELECT customer_id, year(effective_from)::INT AS year, lag(segment) OVER by_start AS from_segment,
           segment AS to_segment, effective_from - lag(effective_from) OVER by_start AS days_before
    FROM stays
    WINDOW by_start AS (PARTITION BY customer_id ORDER BY effective_from, customer_sk)
)
SELECT year, from_segment, to_segment, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       avg(days_before)::DECIMAL(38, 10)::DECIMAL(18, 1) AS avg_days_before
FROM moved
WHERE days_before IS NOT NULL
GROUP BY ALL
