-- The lines whose dates, reported shipping days and late flag disagree, per shipping mode.
SELECT shipping_mode, count(*) AS lines,
       count(*) FILTER (order_date_dateorders IS NULL OR shipping_date_dateorders IS NULL) AS undated,
       count(*) FILTER (shipping_date_dateorders < order_date_dateorders) AS shipped_before_order,
       count(*) FILTER (shipping_date_dateorders::DATE - order_date_dateorders::DATE != days_for_shipping_real)
           AS days_mismatch,
       count(*) FILTER (days_for_shipping_real > days_for_shipment_scheduled AND late_delivery_risk != 1
                        OR days_for_shipping_real <= days_for_shipment_scheduled AND late_delivery_risk != 0)
           AS flag_mismatch
FROM (SELECT DISTINCT * FROM stg_orders)
GROUP BY ALL
