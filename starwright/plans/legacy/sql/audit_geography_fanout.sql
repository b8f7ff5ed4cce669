-- The cities with several members, and what matching by city alone adds to the facts.
WITH cities AS (
    SELECT order_city, order_country, order_region, count(*) AS members, count(DISTINCT order_state) AS states
    FROM dim_geography
    WHERE order_city IS NOT NULL AND order_country IS NOT NULL AND order_region IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT order_city, order_country, order_region, members, states,
       count(order_item_id) AS staged_lines,
       count(order_item_id) * (members - 1) AS extra_rows,
       coalesce(sum(TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2))) * (members - 1), 0)::DECIMAL(22, 2) AS extra_sales
FROM cities LEFT JOIN (SELECT DISTINCT * FROM stg_orders) USING (order_city, order_country, order_region)
GROUP BY order_city, order_country, order_region, members, states
