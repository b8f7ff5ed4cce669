-- Revenue by the segment at order time and the segment today.
WITH today AS (
    SELECT customer_id, segment AS segment_now FROM dim_customer WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_from DESC, customer_sk DESC) = 1
)
SELECT segment AS segment_then, segment_now, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
       sum(sales)::DECIMAL(22, 2) AS total_revenue, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM fact_orders JOIN dim_customer USING (customer_sk) LEFT JOIN today USING (customer_id)
GROUP BY ALL
