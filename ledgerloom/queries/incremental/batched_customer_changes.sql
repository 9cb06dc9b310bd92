-- uses: customer_changes
-- The changes that count when the feed is merged by batches, with the version that each makes.
SELECT *, dense_rank() OVER (ORDER BY batch_no) AS version
FROM customer_changes
QUALIFY customer_id IS NULL OR change_id = max(change_id) OVER (PARTITION BY batch_no, customer_id)
