-- uses: judged_customers, judged_accounts, judged_transactions
SELECT
    'customers' AS table_name, customer_id AS row_key, email AS checked_value,
    [first_name, last_name, email, address, created_at::VARCHAR] AS content,
    ingestion_timestamp, source_file, survives, is_valid, 'no_at_sign' AS failure
FROM judged_customers
UNION ALL
SELECT
    'accounts', account_id, current_balance,
    [customer_id, account_type, current_balance, opened_at::VARCHAR],
    ingestion_timestamp, source_file, survives, is_valid,
    CASE WHEN standardized IS NULL THEN 'unreadable_number' ELSE 'negative_balance' END
FROM judged_accounts
UNION ALL
SELECT
    'transactions', transaction_id, amount,
    [account_id, amount, transaction_type, transaction_date::VARCHAR],
    ingestion_timestamp, source_file, survives, is_valid,
    CASE WHEN standardized IS NULL THEN 'unreadable_number' ELSE 'non_positive_amount' END
FROM judged_transactions
