-- The customer history after every load. A current version ends before the first later load that differs from it.
WITH source AS (
    SELECT customer_id, customer_fname || ' ' || customer_lname AS customer_name,
           COLUMNS('^customer_(segment|city|state|country)$') AS '\1',
           if(isfinite(customer_zipcode), regexp_replace((customer_zipcode + 0)::VARCHAR, '\.0$', ''), NULL) AS zipcode,
           load_date
    FROM stg_order_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, load_date ORDER BY order_date_dateorders DESC NULLS LAST, order_item_id DESC) = 1
),
states AS (
    SELECT *, (segment, city, state, country, zipcode) AS tracked,
           lag(tracked) OVER (PARTITION BY customer_id ORDER BY load_date) AS tracked_before
    FROM source
),
stored AS (SELECT *, (segment, city, state, country, zipcode) AS tracked FROM dim_customer),
versions AS (
    FROM stored
    UNION ALL BY NAME
    SELECT *, load_date AS effective_from, true AS is_current FROM states s
    WHERE tracked IS DISTINCT FROM tracked_before
      AND NOT (tracked_before IS NULL AND EXISTS (
          FROM stored v
          WHERE v.is_current AND v.customer_id = s.customer_id AND v.tracked IS NOT DISTINCT FROM s.tracked))
),
closed AS (
    SELECT v.*,
           (SELECT min(s.load_date) FROM states s
            WHERE v.is_current AND s.customer_id = v.customer_id AND s.tracked IS DISTINCT FROM v.tracked
              AND coalesce(s.load_date > v.load_date, true)) AS closed_on
    FROM versions v
)
SELECT customer_sk, customer_id, customer_name, segment, city, state, country, zipcode, effective_from,
       coalesce(closed_on - 1, effective_to) AS effective_to, is_current AND closed_on IS NULL AS is_current
FROM closed
