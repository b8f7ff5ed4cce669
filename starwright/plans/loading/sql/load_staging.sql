-- The loadable records of the extract as typed staging rows. A header is the line without a record_id.
WITH lines AS (
    SELECT file_id, record_id,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw), '..')], '') AS line
    FROM (SELECT file_id, record_id, record AS raw FROM extract_records WHERE octet_length(record) > 0
          UNION ALL SELECT file_id, NULL, header FROM extract_files)
),
split AS (
    SELECT file_id, record_id,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)*')
),
headers AS (
    SELECT file_id, [translate(lower(trim(field)), ' ()/', '_') FOR field IN fields] AS names
    FROM split WHERE record_id IS NULL
),
records AS (
    SELECT map_from_entries([
               (name, fields[list_position(names, name)]) FOR name IN list_distinct(names)
               IF fields[list_position(names, name)]
                  NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
           ]) AS texts
    FROM split JOIN headers USING (file_id)
    WHERE record_id IS NOT NULL AND len(fields) <= len(names)
),
typed AS (
    SELECT texts,
           map(map_keys(texts), [TRY_CAST(regexp_extract(v, '^(-?[0-9]+)(\.0+)?$', 1) AS BIGINT)
                                 FOR v IN map_values(texts)]) AS wholes,
           map(map_keys(texts), [TRY_CAST(regexp_extract(v, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)
                                 FOR v IN map_values(texts)]) AS numbers,
           map(map_keys(texts), [try_strptime(regexp_extract(v, '^\d\d?/\d\d?/\d{4} \d\d?:\d\d$'), '%m/%d/%Y %H:%M')
                                 FOR v IN map_values(texts)]) AS times
    FROM records
)
SELECT wholes['order_item_id'] AS order_item_id, wholes['order_id'] AS order_id,
       times['order_date_dateorders'] AS order_date_dateorders,
       times['shipping_date_dateorders'] AS shipping_date_dateorders,
       wholes['customer_id'] AS customer_id, texts['customer_fname'] AS customer_fname,
       texts['customer_lname'] AS customer_lname, texts['customer_email'] AS customer_email,
       texts['customer_street'] AS customer_street, texts['customer_segment'] AS customer_segment,
       texts['customer_city'] AS customer_city, texts['customer_state'] AS customer_state,
       texts['customer_country'] AS customer_country, numbers['customer_zipcode'] AS customer_zipcode,
       wholes['product_card_id'] AS product_card_id, texts['product_name'] AS product_name,
       texts['category_name'] AS category_name, texts['department_name'] AS department_name,
       numbers['product_price'] AS product_price, texts['order_city'] AS order_city,
       texts['order_state'] AS order_state, texts['order_country'] AS order_country,
       texts['order_region'] AS order_region, texts['market'] AS market,
       numbers['latitude'] AS latitude, numbers['longitude'] AS longitude, numbers['order_zipcode'] AS order_zipcode,
       texts['shipping_mode'] AS shipping_mode, texts['delivery_status'] AS delivery_status,
       wholes['days_for_shipment_scheduled'] AS days_for_shipment_scheduled,
       wholes['days_for_shipping_real'] AS days_for_shipping_real,
       wholes['late_delivery_risk'] AS late_delivery_risk, wholes['order_item_quantity'] AS order_item_quantity,
       numbers['order_item_product_price'] AS order_item_product_price,
       numbers['order_item_discount'] AS order_item_discount,
       numbers['order_item_discount_rate'] AS order_item_discount_rate,
       numbers['order_item_total'] AS order_item_total, numbers['sales'] AS sales,
       numbers['benefit_per_order'] AS benefit_per_order, numbers['order_profit_per_order'] AS order_profit_per_order,
       numbers['order_item_profit_ratio'] AS order_item_profit_ratio,
       texts['order_status'] AS order_status, texts['type'] AS type, texts['gift_wrap_yn'] AS gift_wrap_yn
FROM typed
