-- One fact row per staged line that a customer version and a product version cover.
WITH lines AS (SELECT DISTINCT *, order_date_dateorders::DATE AS d FROM stg_orders),
keyed AS (
    SELECT l.*,
           (SELECT customer_sk FROM dim_customer v
            WHERE v.customer_id = l.customer_id AND d BETWEEN effective_from AND coalesce(effective_to, d)
            ORDER BY effective_from DESC, customer_sk DESC LIMIT 1) AS customer_sk,
           (SELECT product_sk FROM dim_product
            WHERE product_id = product_card_id AND d BETWEEN effective_from AND coalesce(effective_to, d)
            ORDER BY effective_from DESC, product_sk DESC LIMIT 1) AS product_sk,
           (SELECT min(geography_id) FROM dim_geography g
            WHERE (g.order_city, g.order_state, g.order_country, g.order_region, g.market, g.latitude, g.longitude)
                  IS NOT DISTINCT FROM
                  (l.order_city, l.order_state, l.order_country, l.order_region, l.market, l.latitude, l.longitude)
           ) AS geography_id,
           (SELECT min(shipping_id) FROM dim_shipping s
            WHERE (s.shipping_mode, s.delivery_status, s.days_for_shipment_scheduled, s.days_for_shipping_real)
                  IS NOT DISTINCT FROM
                  (l.shipping_mode, l.delivery_status, l.days_for_shipment_scheduled, l.days_for_shipping_real)
           ) AS shipping_id
    FROM lines l
)
SELECT order_item_id, order_id, customer_sk, product_sk, strftime(d, '%Y%m%d')::INT AS date_id,
       geography_id, shipping_id,
       TRY_CAST(order_item_quantity AS INT) AS quantity,
       TRY_CAST(order_item_product_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
       TRY_CAST(order_item_discount::VARCHAR AS DECIMAL(10, 2)) AS discount_amount,
       TRY_CAST(order_item_discount_rate::VARCHAR AS DECIMAL(6, 4)) AS discount_rate,
       TRY_CAST(order_item_total::VARCHAR AS DECIMAL(12, 2)) AS line_total,
       TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)) AS sales,
       TRY_CAST(benefit_per_order::VARCHAR AS DECIMAL(12, 2)) AS benefit,
       TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)) AS profit,
       TRY_CAST(order_item_profit_ratio::VARCHAR AS DECIMAL(6, 4)) AS profit_ratio,
       TRY_CAST(late_delivery_risk AS INT) AS late_delivery_risk,
       order_status, type AS payment_type
FROM keyed
WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL
