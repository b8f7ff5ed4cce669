-- The late rate over the 28 days up to each order day, per region and shipping mode.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS order_day
    FROM fact_orders WHERE date_id BETWEEN 10000101 AND 99991231
),
daily AS (
    SELECT order_region, shipping_mode, order_day, count(*) AS day_rows, sum(late_delivery_risk) AS late
    FROM facts JOIN dim_geography USING (geography_id) JOIN dim_shipping USING (shipping_id)
    WHERE order_day IS NOT NULL AND late_delivery_risk IN (0, 1)
    GROUP BY ALL
)
SELECT a.order_region, a.shipping_mode, a.order_day, a.day_rows,
       sum(b.day_rows)::BIGINT AS rows_28d, sum(b.late)::BIGINT AS late_28d,
       (100 * sum(b.late) / sum(b.day_rows))::DECIMAL(38, 10)::DECIMAL(18, 1) AS late_rate_pct
FROM daily a
JOIN daily b ON a.order_region IS NOT DISTINCT FROM b.order_region
            AND a.shipping_mode IS NOT DISTINCT FROM b.shipping_mode
            AND a.order_day - b.order_day BETWEEN 0 AND 27
GROUP BY ALL
