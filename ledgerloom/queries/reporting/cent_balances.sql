-- uses: silver_accounts
SELECT customer_id, account_type, current_balance::VARCHAR::DECIMAL(18, 2) AS balance
FROM silver_accounts
WHERE current_balance < 1e12
