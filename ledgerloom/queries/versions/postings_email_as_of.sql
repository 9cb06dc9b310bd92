-- uses: ledger_postings, silver_accounts, silver_customers, customer_states
SELECT transaction_id, state.customer_id, transaction_date, state.email AS email_on_file, change_id
FROM ledger_postings
JOIN silver_accounts USING (account_id)
JOIN silver_customers USING (customer_id)
JOIN customer_states AS state ON state.customer_id = silver_customers.customer_id
WHERE changed_at IS NULL OR changed_at <= transaction_date
QUALIFY step = max(step) OVER (PARTITION BY transaction_id)
