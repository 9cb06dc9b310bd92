-- uses: silver_customers, customer_changes
WITH net AS (
    SELECT
        customer_id,
        last(email ORDER BY change_id) AS email,
        last(first_name ORDER BY change_id) AS first_name,
        first(last_name ORDER BY change_id) AS last_name,
        first(created_at ORDER BY change_id) AS created_at,
        max(change_id) AS last_change_id
    FROM customer_changes
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT
    silver_customers.* REPLACE (net.email AS email, net.first_name AS first_name), last_change_id
FROM silver_customers JOIN net USING (customer_id)
UNION ALL BY NAME
SELECT * FROM silver_customers ANTI JOIN net USING (customer_id)
UNION ALL BY NAME
SELECT * FROM net ANTI JOIN silver_customers USING (customer_id)
