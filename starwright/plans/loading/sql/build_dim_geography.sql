-- Every distinct staged destination.
SELECT NULL::BIGINT AS geography_id, order_city, order_state, order_country, order_region, market, latitude, longitude
FROM stg_orders
GROUP BY ALL
