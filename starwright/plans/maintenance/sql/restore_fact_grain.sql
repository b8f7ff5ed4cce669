-- The first stored row of each order line, by all columns from left to right.
SELECT DISTINCT ON (order_item_id) *, count(*) OVER (PARTITION BY order_item_id) AS copies
FROM fact_orders
ORDER BY ALL NULLS LAST
