-- The lines flagged as suspected fraud beside the others.
SELECT order_status IS NOT DISTINCT FROM 'SUSPECTED_FRAUD' AS is_suspected,
       count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders,
       (100 * count(*) / (SELECT count(*) FROM fact_orders))::DECIMAL(38, 10)::DECIMAL(18, 1) AS share_pct,
       avg(profit)::DECIMAL(38, 10)::DECIMAL(22, 2) AS avg_profit_per_order,
       (SELECT avg(profit) FROM fact_orders)::DECIMAL(38, 10)::DECIMAL(22, 2) AS overall_avg_profit
FROM fact_orders
GROUP BY is_suspected
