-- Active customers, revenue and profit per first-order month, first segment and months since.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders JOIN dim_customer USING (customer_sk) WHERE date_id BETWEEN 10000101 AND 99991231
),
in_cohorts AS (
    SELECT customer_id, d, sales, profit, date_trunc('month', first(d) OVER by_time)::DATE AS cohort_month,
           first(segment) OVER by_time AS segment
    FROM facts WHERE d IS NOT NULL
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY date_id, order_item_id, customer_sk)
),
sized AS (
    SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY cohort_month, segment) AS cohort_size FROM in_cohorts
)
SELECT cohort_month, segment, date_diff('month', cohort_month, d)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       (100 * active_customers / cohort_size)::DECIMAL(38, 10)::DECIMAL(18, 1) AS retention_pct,
       sum(sales)::DECIMAL(22, 2) AS total_revenue, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM sized
GROUP BY cohort_month, segment, months_since, cohort_size
