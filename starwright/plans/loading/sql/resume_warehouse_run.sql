-- The revenue mart straight from the loadable staged lines, with no star in between.
WITH lines AS (
    SELECT DISTINCT *, order_date_dateorders::DATE AS d,
           TRY_CAST(order_item_profit_ratio::VARCHAR AS DECIMAL(6, 4)) AS profit_ratio
    FROM stg_orders
    WHERE customer_id IS NOT NULL AND product_card_id IS NOT NULL AND order_date_dateorders >= DATE '2015-01-01'
)
SELECT year(d)::INT AS year, month(d)::INT AS month, monthname(d) AS month_name, market,
       count(DISTINCT order_id) AS total_orders,
       sum(TRY_CAST(sales::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_revenue,
       sum(TRY_CAST(order_profit_per_order::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(22, 2) AS total_profit,
       (100 * avg(profit_ratio))::DECIMAL(38, 10)::DECIMAL(18, 1) AS avg_margin_pct
FROM lines
GROUP BY ALL
