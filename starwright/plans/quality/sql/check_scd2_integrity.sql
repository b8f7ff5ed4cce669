-- The customers and products whose history has a fault.
WITH history AS (
    SELECT 'dim_customer' AS dimension, customer_id AS natural_id, customer_sk AS sk,
           effective_from, effective_to, is_current
    FROM dim_customer
    UNION ALL
    SELECT 'dim_product', product_id, product_sk, effective_from, effective_to, is_current FROM dim_product
),
compared AS (
    SELECT *, coalesce(effective_to < effective_from, false) AS is_inverted,
           max(coalesce(effective_to, DATE 'infinity')) OVER (
               PARTITION BY dimension, natural_id, is_inverted ORDER BY effective_from, sk
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until
    FROM history
)
SELECT dimension, natural_id, count(*) AS versions,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (is_current != (effective_to IS NULL)) AS flag_mismatches,
       count(*) FILTER (is_inverted) AS inverted_rows,
       count(*) FILTER (NOT is_inverted AND effective_from <= covered_until) AS overlap_rows,
       count(*) FILTER (NOT is_inverted AND effective_from - 1 > covered_until) AS gap_rows
FROM compared
GROUP BY dimension, natural_id
HAVING current_rows != 1 OR greatest(flag_mismatches, inverted_rows, overlap_rows, gap_rows) > 0
