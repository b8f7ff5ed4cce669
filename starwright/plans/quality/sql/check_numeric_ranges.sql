-- The staged numbers that overflow their warehouse type or change when rounded to it.
WITH targets(column_name, target_type) AS (VALUES
    ('order_item_quantity', 'int'), ('late_delivery_risk', 'int'),
    ('product_price', 'decimal(10,2)'), ('order_item_product_price', 'decimal(10,2)'),
    ('order_item_discount', 'decimal(10,2)'),
    ('order_item_total', 'decimal(12,2)'), ('sales', 'decimal(12,2)'),
    ('benefit_per_order', 'decimal(12,2)'), ('order_profit_per_order', 'decimal(12,2)'),
    ('order_item_discount_rate', 'decimal(6,4)'), ('order_item_profit_ratio', 'decimal(6,4)')
),
texts AS (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM stg_orders) ON COLUMNS(*) INTO NAME column_name VALUE text),
converted AS (
    SELECT *, CASE target_type WHEN 'int' THEN TRY_CAST(text AS INT)::VARCHAR
                               WHEN 'decimal(10,2)' THEN TRY_CAST(text AS DECIMAL(10, 2))::VARCHAR
                               WHEN 'decimal(12,2)' THEN TRY_CAST(text AS DECIMAL(12, 2))::VARCHAR
                               ELSE TRY_CAST(text AS DECIMAL(6, 4))::VARCHAR END AS stored
    FROM targets LEFT JOIN texts USING (column_name)
)
SELECT column_name, target_type, count(text) AS filled_rows, count(text) - count(stored) AS overflow_rows,
       count(*) FILTER (stored::DOUBLE != text::DOUBLE) AS rounded_rows, overflow_rows = 0 AS passed
FROM converted
GROUP BY column_name, target_type
