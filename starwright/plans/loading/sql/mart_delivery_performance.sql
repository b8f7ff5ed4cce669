-- Late rate and mean delay by market, region and shipping mode.
SELECT market, order_region, shipping_mode, count(*) AS total_orders,
       sum(late_delivery_risk)::BIGINT AS late_orders,
       (100 * avg(late_delivery_risk))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_rate_pct,
       avg(days_for_shipping_real - days_for_shipment_scheduled)::VARCHAR::DECIMAL(22, 2) AS avg_delay_days
FROM fact_orders JOIN dim_geography USING (geography_id) JOIN dim_shipping USING (shipping_id)
GROUP BY ALL
