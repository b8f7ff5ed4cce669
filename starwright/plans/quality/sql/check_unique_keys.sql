-- The repeats in each surrogate and natural key.
WITH checks(check_name, copies) AS (VALUES
    ('stg_orders.order_item_id', ARRAY(SELECT count(*) FROM stg_orders GROUP BY order_item_id)),
    ('fact_orders.order_item_id', ARRAY(SELECT count(*) FROM fact_orders GROUP BY order_item_id)),
    ('dim_customer.customer_sk', ARRAY(SELECT count(*) FROM dim_customer GROUP BY customer_sk)),
    ('dim_customer.current_id', ARRAY(SELECT count(*) FROM dim_customer WHERE is_current GROUP BY customer_id)),
    ('dim_product.product_sk', ARRAY(SELECT count(*) FROM dim_product GROUP BY product_sk)),
    ('dim_product.current_id', ARRAY(SELECT count(*) FROM dim_product WHERE is_current GROUP BY product_id)),
    ('dim_geography.geography_id', ARRAY(SELECT count(*) FROM dim_geography GROUP BY geography_id)),
    ('dim_geography.natural_key', ARRAY(
        SELECT count(*) FROM dim_geography
        GROUP BY order_city, order_state, order_country, order_region, market, latitude, longitude)),
    ('dim_shipping.shipping_id', ARRAY(SELECT count(*) FROM dim_shipping GROUP BY shipping_id)),
    ('dim_shipping.natural_key', ARRAY(
        SELECT count(*) FROM dim_shipping
        GROUP BY shipping_mode, delivery_status, days_for_shipment_scheduled, days_for_shipping_real))
)
SELECT check_name, coalesce(list_sum(copies), 0)::BIGINT AS rows_checked,
       len([n FOR n IN copies IF n > 1]) AS repeated_keys,
       rows_checked - len(copies) AS surplus_rows,
       repeated_keys = 0 AS passed
FROM checks
