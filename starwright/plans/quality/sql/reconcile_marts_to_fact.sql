-- The fact rows that each mart includes, and those that it leaves out by cause.
WITH outcomes AS (
    SELECT sales, profit,
           CASE WHEN g.geography_id IS NULL THEN 'no_geography' WHEN s.shipping_id IS NULL THEN 'no_shipping'
                ELSE 'included' END AS delivery_performance,
           CASE WHEN p.product_sk IS NULL THEN 'no_product' WHEN NOT is_current THEN 'closed_product'
                ELSE 'included' END AS product_profitability,
           CASE WHEN date_id NOT BETWEEN 10000101 AND 99991231
                     OR TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) IS NULL THEN 'no_date'
                WHEN g.geography_id IS NULL THEN 'no_geography' ELSE 'included' END AS monthly_revenue
    FROM fact_orders
    LEFT JOIN dim_geography g USING (geography_id)
    LEFT JOIN dim_shipping s USING (shipping_id)
    LEFT JOIN dim_product p USING (product_sk)
)
SELECT mart, outcome, count(*) AS fact_rows, sum(sales)::DECIMAL(22, 2) AS sales, sum(profit)::DECIMAL(22, 2) AS profit
FROM (UNPIVOT outcomes ON COLUMNS(* EXCLUDE (sales, profit)) INTO NAME mart VALUE outcome)
GROUP BY ALL
