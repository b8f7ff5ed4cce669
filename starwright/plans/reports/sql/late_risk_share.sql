-- The share of rated lines, and of rated orders, that risk being late.
SELECT count(*) AS fact_rows,
       count(late_delivery_risk) AS rated_rows,
       count(*) FILTER (late_delivery_risk = 1) AS late_rows,
       (100 * late_rows / nullif(rated_rows, 0))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_rate_pct,
       count(DISTINCT order_id) FILTER (late_delivery_risk IS NOT NULL) AS rated_orders,
       count(DISTINCT order_id) FILTER (late_delivery_risk = 1) AS late_orders,
       (100 * late_orders / nullif(rated_orders, 0))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_order_pct
FROM fact_orders
