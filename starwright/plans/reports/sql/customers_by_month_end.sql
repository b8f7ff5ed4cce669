-- Customers per segment and country at each month end of 2015 to 2018.
WITH month_ends AS (SELECT last_day(make_date(2015 + n // 12, 1 + n % 12, 1)) AS month_end FROM range(48) t(n)),
versions AS (
    FROM month_ends JOIN dim_customer ON month_end BETWEEN effective_from AND coalesce(effective_to, month_end)
    QUALIFY row_number() OVER (PARTITION BY month_end, customer_id ORDER BY effective_from DESC, customer_sk DESC) = 1
)
SELECT month_end, segment, country, count(*) AS customers FROM versions GROUP BY ALL
