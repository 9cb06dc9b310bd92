-- uses: silver_accounts
SELECT *, 1::BIGINT AS version FROM silver_accounts WHERE current_balance > 0
