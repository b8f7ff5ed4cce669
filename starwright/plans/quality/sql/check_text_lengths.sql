-- The staged texts against the widths of their warehouse columns.
WITH limits(column_name, max_allowed) AS (VALUES
    ('customer_name', 200), ('customer_segment', 100), ('customer_city', 100), ('customer_state', 100),
    ('customer_country', 100), ('product_name', 200), ('category_name', 100), ('department_name', 100),
    ('order_status', 50), ('type', 50), ('customer_zipcode', 20)
),
printed AS (
    SELECT *, regexp_replace((customer_zipcode + 0)::VARCHAR, '\.0$', '') AS shortest,
           regexp_replace(shortest, '[-.]|e.*', '', 'g') AS digits,
           TRY_CAST(split_part(shortest, 'e', 2) AS INT) AS exponent, if(customer_zipcode < 0, '-', '') AS minus
    FROM stg_orders
),
lines AS (
    SELECT * REPLACE (CASE WHEN exponent > 0 THEN minus || rpad(digits, exponent + 1, '0')
                           WHEN exponent < 0 THEN minus || '0.' || repeat('0', -exponent - 1) || digits
                           WHEN isfinite(customer_zipcode) THEN shortest END AS customer_zipcode)
    FROM printed
),
texts AS (
    UNPIVOT (SELECT customer_fname || ' ' || customer_lname AS customer_name, COLUMNS(*)::VARCHAR FROM lines)
    ON COLUMNS(*) INTO NAME column_name VALUE text
)
SELECT column_name, max_allowed, max(length(text))::INT AS max_length,
       count(*) FILTER (length(text) > max_allowed) AS rows_over,
       count(DISTINCT text) FILTER (length(text) > max_allowed) AS values_over,
       rows_over = 0 AS passed
FROM limits LEFT JOIN texts USING (column_name)
GROUP BY column_name, max_allowed
