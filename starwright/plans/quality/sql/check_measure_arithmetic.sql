-- How far the amounts of the fact rows are from what their other amounts imply.
WITH differences AS (
    UNPIVOT (
        SELECT line_total - quantity * unit_price::DECIMAL(22, 2) AS line_total_gross,
               line_total - (f.sales - discount_amount) AS line_total_net,
               f.sales - quantity * unit_price::DECIMAL(22, 2) AS sales,
               discount_amount - f.sales::DECIMAL(22, 2) * discount_rate AS discount,
               f.profit - f.sales::DECIMAL(22, 2) * profit_ratio AS profit,
               f.benefit - f.profit AS benefit
        FROM fact_orders f
    ) ON COLUMNS(*) INTO NAME rule VALUE difference
)
SELECT rule, count(difference) AS rows_checked, count(*) FILTER (abs(difference) > 0.01) AS violations,
       max(abs(difference))::DECIMAL(22, 2) AS max_difference
FROM unnest(['line_total_gross', 'line_total_net', 'sales', 'discount', 'profit', 'benefit']) rules(rule)
LEFT JOIN differences USING (rule)
GROUP BY rule
