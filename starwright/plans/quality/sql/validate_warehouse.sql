-- The size of each table, and the facts that lack a customer or product key.
SELECT check_name, row_count, if(check_name = 'orphaned_rows', row_count = 0, NULL) AS passed
FROM (VALUES
    ('staging.stg_orders', (SELECT count(*) FROM stg_orders)),
    ('warehouse.dim_customer', (SELECT count(*) FROM dim_customer)),
    ('warehouse.dim_product', (SELECT count(*) FROM dim_product)),
    ('warehouse.dim_date', (SELECT count(DISTINCT order_date_dateorders::DATE) FROM stg_orders)),
    ('warehouse.dim_geography', (SELECT count(*) FROM dim_geography)),
    ('warehouse.dim_shipping', (SELECT count(*) FROM dim_shipping)),
    ('warehouse.fact_orders', (SELECT count(*) FROM fact_orders)),
    ('orphaned_rows', (SELECT count(*) FILTER (customer_sk IS NULL OR product_sk IS NULL) FROM fact_orders))
) checks(check_name, row_count)
