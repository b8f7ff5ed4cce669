-- Each market's month against the calendar month before, and its place within the month.
WITH facts AS (
    SELECT *, TRY(make_date(date_id // 10000, date_id // 100 % 100, date_id % 100)) AS d
    FROM fact_orders WHERE date_id BETWEEN 10000101 AND 99991231
),
mart AS (
    SELECT year(d)::INT AS year, month(d)::INT AS month, market,
           sum(sales)::DECIMAL(22, 2) AS total_revenue, sum(profit)::DECIMAL(22, 2) AS total_profit,
           (100 * avg(profit_ratio))::DECIMAL(38, 10)::DECIMAL(18, 1) AS avg_margin_pct
    FROM facts JOIN dim_geography USING (geography_id)
    WHERE d IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       (m.total_revenue - b.total_revenue)::DECIMAL(22, 2) AS revenue_change,
       (m.total_profit - b.total_profit)::DECIMAL(22, 2) AS profit_change,
       (100 * revenue_change / nullif(abs(b.total_revenue), 0))::DECIMAL(38, 10)::DECIMAL(18, 1) AS revenue_change_pct,
       if(m.total_revenue IS NULL, NULL,
          rank() OVER (PARTITION BY m.year, m.month ORDER BY m.total_revenue DESC NULLS LAST)) AS revenue_rank
FROM mart m
LEFT JOIN mart b ON b.market IS NOT DISTINCT FROM m.market AND b.year * 12 + b.month + 1 = m.year * 12 + m.month
