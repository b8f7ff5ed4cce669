-- The stored members, and the staged destinations that are not among them.
SELECT *, false AS is_new FROM dim_geography
UNION ALL
SELECT NULL, *, true
FROM (SELECT order_city, order_state, order_country, order_region, market, latitude, longitude FROM stg_orders
      EXCEPT SELECT * EXCLUDE (geography_id) FROM dim_geography)
