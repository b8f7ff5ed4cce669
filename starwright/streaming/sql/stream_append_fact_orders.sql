-- One fact row per staged line that a customer version and a product version cover.
SELECT order_item_id, order_id, customer_sk, product_sk, strftime(d, '%Y%m%d')::INT AS date_id,
       TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)) AS sales,
       TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)) AS profit
FROM (SELECT *, product_card_id AS product_id, order_date_dateorders::DATE AS d FROM stg_orders)
JOIN dim_customer c USING (customer_id)
JOIN dim_product p USING (product_id)
WHERE d BETWEEN c.effective_from AND coalesce(c.effective_to, d)
  AND d BETWEEN p.effective_from AND coalesce(p.effective_to, d)
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY c.effective_from DESC, customer_sk DESC, p.effective_from DESC, product_sk DESC) = 1
