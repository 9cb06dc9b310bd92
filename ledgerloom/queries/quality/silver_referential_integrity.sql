-- uses: silver_customers, silver_accounts, silver_transactions
SELECT transaction_id, account_id, amount, transaction_type, transaction_date, customer_id
FROM silver_transactions
JOIN silver_accounts USING (account_id)
JOIN silver_customers USING (customer_id)
