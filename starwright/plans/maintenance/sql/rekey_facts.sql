-- The fact rows whose customer or product key is not that of the version valid on their day.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders WHERE date_id BETWEEN 10000101 AND 99991231
),
rekeyed AS (
    SELECT order_item_id, date_id, customer_sk AS old_customer_sk,
           coalesce((SELECT v.customer_sk FROM dim_customer held JOIN dim_customer v USING (customer_id)
                     WHERE held.customer_sk = f.customer_sk
                       AND d BETWEEN v.effective_from AND coalesce(v.effective_to, d)
                     ORDER BY v.effective_from DESC, v.customer_sk DESC LIMIT 1), customer_sk) AS new_customer_sk,
           product_sk AS old_product_sk,
           coalesce((SELECT v.product_sk FROM dim_product held JOIN dim_product v USING (product_id)
                     WHERE held.product_sk = f.product_sk
                       AND d BETWEEN v.effective_from AND coalesce(v.effective_to, d)
                     ORDER BY v.effective_from DESC, v.product_sk DESC LIMIT 1), product_sk) AS new_product_sk
    FROM facts f
)
SELECT * FROM rekeyed WHERE new_customer_sk != old_customer_sk OR new_product_sk != old_product_sk
