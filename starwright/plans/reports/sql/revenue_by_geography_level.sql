-- Revenue, profit and distinct orders per country, region and market, and in total.
SELECT level,
       if(level = 'total', NULL, market) AS market,
       if(level IN ('region', 'country'), order_region, NULL) AS order_region,
       if(level = 'country', order_country, NULL) AS order_country,
       count(*) AS fact_rows, count(DISTINCT order_id) AS orders,
       sum(sales)::DECIMAL(22, 2) AS total_revenue, sum(profit)::DECIMAL(22, 2) AS total_profit
FROM (SELECT *, unnest(['country', 'region', 'market', 'total']) AS level
      FROM fact_orders JOIN dim_geography USING (geography_id))
GROUP BY 1, 2, 3, 4
