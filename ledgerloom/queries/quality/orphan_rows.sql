-- uses: silver_customers, silver_accounts, silver_transactions
SELECT
    table_name, row_key, parent_key,
    CASE
        WHEN parent_key IS NULL THEN 'null_key'
        WHEN was_delivered THEN 'parent_rejected'
        ELSE 'parent_unknown'
    END AS cause
FROM (
    SELECT 'accounts', account_id, customer_id,
        customer_id IN (SELECT customer_id FROM raw_customers)
    FROM silver_accounts ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'transactions', transaction_id, account_id,
        account_id IN (SELECT account_id FROM raw_accounts)
    FROM silver_transactions ANTI JOIN silver_accounts USING (account_id)
) AS orphans(table_name, row_key, parent_key, was_delivered)
