-- The customer history after every staged variant was merged on 2018-07-01.
WITH variants AS (
    SELECT DISTINCT customer_id, customer_fname || ' ' || customer_lname AS customer_name,
           COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
           if(isfinite(customer_zipcode), regexp_replace((customer_zipcode + 0)::VARCHAR, '\.0$', ''), NULL) AS zipcode
    FROM stg_orders
    WHERE customer_id IS NOT NULL
),
compared AS (
    SELECT customer_sk,
           bool_or((v.segment, v.city, v.state, v.country, v.zipcode)
                   IS DISTINCT FROM (s.segment, s.city, s.state, s.country, s.zipcode)) AS differs
    FROM dim_customer v JOIN variants s USING (customer_id)
    WHERE is_current
    GROUP BY ALL
),
stored AS (
    SELECT v.* REPLACE (if(differs, DATE '2018-06-30', effective_to) AS effective_to,
                        if(differs, false, is_current) AS is_current)
    FROM dim_customer v LEFT JOIN compared USING (customer_sk)
)
FROM stored
UNION ALL
SELECT NULL, * EXCLUDE (zip), DATE '2018-07-01', NULL, true
FROM (SELECT *, coalesce(zipcode, '') AS zip FROM variants)
ANTI JOIN (SELECT *, coalesce(zipcode, '') AS zip FROM stored WHERE is_current)
USING (customer_id, segment, city, state, country, zip)
