-- Late rate and mean delay over the latest state of each line in the loads.
WITH lines AS (
    FROM stg_order_updates QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) = 1
)
SELECT market, order_region, shipping_mode, count(*) AS total_orders,
       TRY_CAST(sum(late_delivery_risk) AS BIGINT) AS late_orders,
       (100 * avg(late_delivery_risk))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_rate_pct,
       avg(days_for_shipping_real - days_for_shipment_scheduled)::VARCHAR::DECIMAL(22, 2) AS avg_delay_days
FROM lines
GROUP BY ALL
