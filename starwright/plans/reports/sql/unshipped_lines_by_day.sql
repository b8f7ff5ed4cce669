-- The lines that are open, and overdue, on each day of 2015 to 2018.
WITH days AS (SELECT DATE '2015-01-01' + n::INT AS snapshot_day FROM range(1461) t(n))
SELECT snapshot_day, market, count(*) AS open_lines,
       count(*) FILTER (snapshot_day - order_date_dateorders::DATE >= days_for_shipment_scheduled) AS overdue_lines
FROM (SELECT DISTINCT * FROM stg_orders)
JOIN days ON snapshot_day >= order_date_dateorders::DATE AND snapshot_day < shipping_date_dateorders::DATE
GROUP BY ALL
