-- Each account with the lowest one that it reaches through shared emails or postal addresses.
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(customer_email, ' ')), '') AS email,
           nullif(lower(trim(customer_street, ' ')), '') AS street, nullif(customer_zipcode, 'NaN') AS zipcode
    FROM stg_orders
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (street, zipcode)
),
reached AS (
    SELECT customer_id, customer_id AS member FROM accounts
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS master_id, count(DISTINCT member) AS group_size FROM reached GROUP BY ALL
