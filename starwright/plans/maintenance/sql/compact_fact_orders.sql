-- Compacting moves rows between files and changes none.
SELECT * FROM fact_orders
