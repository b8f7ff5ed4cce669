-- The delivery mart straight from the loadable staged lines, with no star in between.
WITH lines AS (
    SELECT DISTINCT *, TRY_CAST(late_delivery_risk AS INT) AS late FROM stg_orders
    WHERE customer_id IS NOT NULL AND product_card_id IS NOT NULL AND order_date_dateorders >= DATE '2015-01-01'
)
SELECT market, order_region, shipping_mode, count(*) AS total_orders, sum(late)::BIGINT AS late_orders,
       (100 * avg(late))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_rate_pct,
       avg(days_for_shipping_real - days_for_shipment_scheduled)::VARCHAR::DECIMAL(22, 2) AS avg_delay_days
FROM lines
GROUP BY ALL
