-- Units and profit in the 28 days before and from each change of a list price.
WITH changes AS (
    SELECT product_sk, product_id, effective_from AS changed_on,
           lag(product_price) OVER (PARTITION BY product_id ORDER BY effective_from, product_sk) AS old_price,
           product_price AS new_price
    FROM dim_product
    WHERE coalesce(effective_to >= effective_from, true)
    QUALIFY old_price != new_price
),
sold AS (
    SELECT product_id, quantity, profit, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders JOIN dim_product USING (product_sk)
    WHERE date_id BETWEEN 10000101 AND 99991231
)
SELECT changes.*,
       coalesce(sum(quantity) FILTER (d - changed_on BETWEEN -28 AND -1), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (d - changed_on BETWEEN 0 AND 27), 0)::BIGINT AS units_after,
       coalesce(sum(profit) FILTER (d - changed_on BETWEEN -28 AND -1), 0)::DECIMAL(22, 2) AS profit_before,
       coalesce(sum(profit) FILTER (d - changed_on BETWEEN 0 AND 27), 0)::DECIMAL(22, 2) AS profit_after
FROM changes LEFT JOIN sold USING (product_id)
GROUP BY ALL
