-- Every distinct staged mode, status and duration, with its delay.
SELECT NULL::BIGINT AS shipping_id, shipping_mode, delivery_status, days_for_shipment_scheduled,
       days_for_shipping_real, TRY(days_for_shipping_real - days_for_shipment_scheduled) AS delay_days
FROM stg_orders
GROUP BY ALL
