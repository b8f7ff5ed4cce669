-- The members under the names that their chains of rename notices end in.
WITH RECURSIVE notices AS (
    SELECT field_name, old_name, new_name FROM geography_renames
    WHERE old_name IS NOT NULL AND new_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY field_name, old_name ORDER BY issued_on DESC, rename_id DESC) = 1
),
reached AS (
    FROM notices
    UNION
    SELECT r.field_name, r.old_name, n.new_name
    FROM reached r JOIN notices n ON n.field_name = r.field_name AND n.old_name = r.new_name
),
finals AS (FROM reached r ANTI JOIN notices n ON n.field_name = r.field_name AND n.old_name = r.new_name)
SELECT geography_id,
       coalesce(a.new_name, order_city) AS order_city,
       coalesce(b.new_name, order_state) AS order_state,
       coalesce(c.new_name, order_country) AS order_country,
       coalesce(d.new_name, order_region) AS order_region,
       coalesce(e.new_name, market) AS market,
       latitude, longitude,
       coalesce(a.new_name, b.new_name, c.new_name, d.new_name, e.new_name) IS NOT NULL AS changed
FROM dim_geography
LEFT JOIN finals a ON a.field_name = 'order_city' AND a.old_name = order_city
LEFT JOIN finals b ON b.field_name = 'order_state' AND b.old_name = order_state
LEFT JOIN finals c ON c.field_name = 'order_country' AND c.old_name = order_country
LEFT JOIN finals d ON d.field_name = 'order_region' AND d.old_name = order_region
LEFT JOIN finals e ON e.field_name = 'market' AND e.old_name = market
