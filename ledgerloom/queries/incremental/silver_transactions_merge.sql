-- uses: silver_transactions, clean_landed_transactions
SELECT * FROM clean_landed_transactions WHERE transaction_id IS NOT NULL
UNION ALL BY NAME
SELECT * EXCLUDE ingestion_timestamp
FROM silver_transactions ANTI JOIN clean_landed_transactions USING (transaction_id)
