-- How empty each staging column is.
WITH counts AS (
    UNPIVOT (
        SELECT [count(*), count(*) - count(COLUMNS(*)), count(if(trim(COLUMNS(*)::VARCHAR, ' ') = '', 1, NULL))]
        FROM stg_orders
    ) ON COLUMNS(*) INTO NAME column_name VALUE n
)
SELECT column_name, n[1] AS total_rows, n[2] AS null_rows, n[3] AS blank_rows,
       (100 * null_rows / nullif(total_rows, 0))::DECIMAL(38, 10)::DECIMAL(18, 1) AS null_pct,
       CASE null_rows WHEN 0 THEN 'complete' WHEN total_rows THEN 'drop' ELSE 'nullable' END AS verdict
FROM counts
