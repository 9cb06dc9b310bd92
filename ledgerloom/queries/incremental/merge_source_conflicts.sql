-- uses: silver_customers
SELECT
    batch_no, customer_id,
    CASE WHEN customer_id IN (SELECT customer_id FROM silver_customers)
        THEN 'ambiguous_update' ELSE 'duplicate_insert' END AS conflict,
    count(*) AS source_rows,
    count(DISTINCT change_id) AS distinct_changes,
    max(change_id) AS last_change_id
FROM customer_updates
WHERE customer_id IS NOT NULL
GROUP BY batch_no, customer_id
HAVING source_rows > 1
