-- What becomes of each line that was set aside, judged by its latest load.
WITH lines AS (
    SELECT *, order_date_dateorders::DATE AS d FROM rejected_lines
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY load_date DESC) = 1
),
keyed AS (
    SELECT order_item_id,
           (SELECT customer_sk FROM dim_customer v
            WHERE v.customer_id = l.customer_id AND d BETWEEN effective_from AND coalesce(effective_to, d)
            ORDER BY effective_from DESC, customer_sk DESC LIMIT 1) AS customer_sk,
           (SELECT product_sk FROM dim_product
            WHERE product_id = product_card_id AND d BETWEEN effective_from AND coalesce(effective_to, d)
            ORDER BY effective_from DESC, product_sk DESC LIMIT 1) AS product_sk,
           strftime(d, '%Y%m%d')::INT AS date_id,
           (SELECT min(geography_id) FROM dim_geography g
            WHERE (g.order_city, g.order_state, g.order_country, g.order_region, g.market, g.latitude, g.longitude)
                  IS NOT DISTINCT FROM
                  (l.order_city, l.order_state, l.order_country, l.order_region, l.market, l.latitude, l.longitude)
           ) AS geography_id,
           (SELECT min(shipping_id) FROM dim_shipping s
            WHERE (s.shipping_mode, s.delivery_status, s.days_for_shipment_scheduled, s.days_for_shipping_real)
                  IS NOT DISTINCT FROM
                  (l.shipping_mode, l.delivery_status, l.days_for_shipment_scheduled, l.days_for_shipping_real)
           ) AS shipping_id,
           TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)) AS sales,
           TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)) AS profit
    FROM lines l
),
judged AS (
    SELECT order_item_id,
           CASE WHEN order_item_id IN (SELECT order_item_id FROM fact_orders) THEN 'already_loaded'
                WHEN date_id IS NULL THEN 'no_order_date'
                WHEN customer_sk IS NULL THEN 'no_customer_version'
                WHEN product_sk IS NULL THEN 'no_product_version'
                ELSE 'loaded' END AS outcome
    FROM keyed
)
SELECT judged.*, keyed.* EXCLUDE (order_item_id)
FROM judged LEFT JOIN keyed ON keyed.order_item_id = if(outcome = 'loaded', judged.order_item_id, NULL)
