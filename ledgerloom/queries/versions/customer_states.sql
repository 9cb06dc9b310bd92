-- uses: silver_customers, customer_changes
-- Each customer's silver values followed by their dated changes, numbered in that order.
SELECT
    *,
    row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST, change_id) AS step
FROM (
    SELECT customer_id, email, first_name, changed_at, change_id
    FROM customer_changes WHERE changed_at IS NOT NULL
    UNION ALL
    SELECT customer_id, email, first_name, NULL, NULL FROM silver_customers
)
WHERE customer_id IS NOT NULL
