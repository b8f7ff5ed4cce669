-- Every order with a line that was ever flagged, and how many of those lines still are.
WITH sightings AS (
    SELECT *, load_date = max(load_date) OVER (PARTITION BY order_id, order_item_id) AS is_latest
    FROM stg_order_updates
    WHERE order_id IS NOT NULL
)
SELECT order_id, min(load_date) AS first_flagged_on, max(load_date) AS last_flagged_on,
       count(DISTINCT order_item_id) AS flagged_lines,
       count(DISTINCT order_item_id) FILTER (is_latest) AS still_flagged_lines,
       NOT bool_or(is_latest) AS is_cleared
FROM sightings
WHERE order_status = 'SUSPECTED_FRAUD'
GROUP BY order_id
