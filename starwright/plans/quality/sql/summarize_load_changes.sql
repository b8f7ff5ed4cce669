-- Each load's lines against their predecessors in earlier loads or in staging.
WITH sightings AS (
    SELECT order_item_id, load_date, order_status, order_date_dateorders::DATE AS order_day,
           row(*COLUMNS(* EXCLUDE (load_date))) AS content, count(*) AS copies
    FROM (FROM stg_order_updates UNION ALL BY NAME FROM stg_orders)
    GROUP BY ALL
),
compared AS (
    SELECT *, row_number() OVER by_load = 1 AS is_new,
           content IS DISTINCT FROM lag(content) OVER by_load AS differs,
           order_status IS DISTINCT FROM lag(order_status) OVER by_load AS status_differs
    FROM sightings
    WINDOW by_load AS (PARTITION BY order_item_id ORDER BY load_date NULLS FIRST)
)
SELECT load_date, count(*) AS lines, (sum(copies) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (is_new) AS new_lines,
       count(*) FILTER (NOT differs) AS unchanged_lines,
       count(*) FILTER (differs AND NOT is_new) AS changed_lines,
       count(*) FILTER (status_differs AND NOT is_new) AS status_changes,
       count(*) FILTER (is_new AND load_date - order_day > 14) AS late_new_lines
FROM compared
WHERE load_date IS NOT NULL
GROUP BY ALL
