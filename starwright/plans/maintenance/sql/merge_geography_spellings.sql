-- Each member that gives way to a twin which differs only in case or spacing.
WITH members AS (
    SELECT geography_id, latitude, longitude,
           [nullif(lower(regexp_replace(trim(name, ' '), ' +', ' ', 'g')), '')
            FOR name IN [order_city, order_state, order_country, order_region, market]] AS names,
           (SELECT count(*) FROM fact_orders f WHERE f.geography_id = g.geography_id) AS fact_rows
    FROM dim_geography g
)
SELECT geography_id,
       first(geography_id) OVER (PARTITION BY names, latitude, longitude ORDER BY fact_rows DESC, geography_id)
           AS survivor_id,
       fact_rows
FROM members
QUALIFY survivor_id != geography_id
