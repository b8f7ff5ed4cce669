-- The ten most profitable products of each year and market.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders WHERE date_id BETWEEN 10000101 AND 99991231
),
totals AS (
    SELECT year(d)::INT AS year, market, product_id, sum(profit)::DECIMAL(22, 2) AS total_profit, count(*) AS fact_rows
    FROM facts JOIN dim_product USING (product_sk) JOIN dim_geography USING (geography_id)
    WHERE d IS NOT NULL AND profit IS NOT NULL
    GROUP BY ALL
),
newest AS (
    FROM dim_product
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY effective_from DESC, product_sk DESC) = 1
)
SELECT year, market,
       (row_number() OVER (PARTITION BY year, market ORDER BY total_profit DESC, product_id))::INT AS position,
       product_id, product_name, total_profit, fact_rows
FROM totals JOIN newest USING (product_id)
QUALIFY position <= 10
