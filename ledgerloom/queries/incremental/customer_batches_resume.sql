-- uses: customer_versions
SELECT * FROM customer_versions
WHERE version = (SELECT count(DISTINCT batch_no) FROM customer_updates)
