-- The markets in the first two places by revenue.
WITH markets AS (
    SELECT market, sum(sales)::DECIMAL(22, 2) AS total_revenue
    FROM fact_orders JOIN dim_geography USING (geography_id)
    WHERE market IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank,
       (100 * total_revenue / nullif(sum(total_revenue) OVER (), 0))::DECIMAL(38, 10)::DECIMAL(18, 1)
           AS revenue_share_pct,
       (max(total_revenue) OVER () - total_revenue)::DECIMAL(22, 2) AS behind_leader
FROM markets
QUALIFY revenue_rank <= 2
