-- The customer versions that are flagged as current.
SELECT * FROM dim_customer WHERE is_current
