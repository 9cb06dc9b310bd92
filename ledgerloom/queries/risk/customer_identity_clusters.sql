-- uses: silver_customers
WITH RECURSIVE holders AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY link) AS first_holder
    FROM (
        SELECT
            customer_id,
            unnest(['email ' || email, 'address ' || nullif(lower(trim(address, ' ')), '')]) AS link
        FROM silver_customers
    )
    WHERE customer_id IS NOT NULL AND link IS NOT NULL
),
edges(one, other) AS (
    SELECT customer_id, first_holder FROM holders UNION SELECT first_holder, customer_id FROM holders
),
connected(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM holders
    UNION
    SELECT other, origin FROM connected JOIN edges ON one = customer_id WHERE origin < other
)
SELECT
    customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM connected
GROUP BY customer_id
