-- Markets, regions and shipping modes ranked by their rounded late rate.
WITH mart AS (
    SELECT market, order_region, shipping_mode,
           (100 * avg(late_delivery_risk))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_rate_pct,
           avg(days_for_shipping_real - days_for_shipment_scheduled)::VARCHAR::DECIMAL(22, 2) AS avg_delay_days
    FROM fact_orders JOIN dim_geography USING (geography_id) JOIN dim_shipping USING (shipping_id)
    GROUP BY ALL
)
SELECT *, if(late_rate_pct IS NULL, NULL, rank() OVER (ORDER BY late_rate_pct DESC NULLS LAST)) AS late_rank FROM mart
