-- uses: silver_customers, customer_changes
WITH latest AS (
    SELECT * FROM customer_changes
    QUALIFY customer_id IS NULL OR change_id = max(change_id) OVER (PARTITION BY customer_id)
)
SELECT * FROM silver_customers ANTI JOIN latest USING (customer_id)
UNION ALL BY NAME
SELECT silver_customers.* REPLACE (latest.email AS email, latest.first_name AS first_name)
FROM silver_customers JOIN latest USING (customer_id)
UNION ALL BY NAME
SELECT customer_id, email, first_name, last_name, created_at
FROM latest ANTI JOIN silver_customers USING (customer_id)
