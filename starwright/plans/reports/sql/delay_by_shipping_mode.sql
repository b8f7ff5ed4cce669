-- The mean delay of each shipping mode, with the worst and the most punctual marked.
WITH modes AS (
    SELECT shipping_mode, count(*) AS fact_rows,
           count(days_for_shipping_real - days_for_shipment_scheduled) AS timed_rows,
           avg(days_for_shipping_real - days_for_shipment_scheduled)::VARCHAR::DECIMAL(22, 2) AS avg_delay_days
    FROM fact_orders JOIN dim_shipping USING (shipping_id)
    GROUP BY ALL
)
SELECT *, coalesce(avg_delay_days = (SELECT max(avg_delay_days) FROM modes), false) AS is_worst,
       coalesce(abs(avg_delay_days) = (SELECT min(abs(avg_delay_days)) FROM modes), false) AS is_most_reliable
FROM modes
