-- uses: judged_customers, judged_accounts, judged_transactions
WITH checked AS (
    SELECT
        'customers' AS table_name, customer_id AS row_key, standardized AS clean_text,
        [if(is_valid, NULL, 'valid_email')] AS verdicts
    FROM judged_customers WHERE survives
    UNION ALL
    SELECT
        'accounts', account_id, lower(trim(account_type, ' ')) AS kind,
        [
            if(is_valid, NULL, 'valid_balance'),
            if(kind IN ('savings', 'checking', 'investment', 'credit'), NULL, 'known_type')
        ]
    FROM judged_accounts WHERE survives
    UNION ALL
    SELECT
        'transactions', transaction_id, lower(trim(transaction_type, ' ')) AS kind,
        [
            if(is_valid, NULL, 'valid_amount'),
            if(kind IN ('debit', 'credit'), NULL, 'known_type'),
            if(transaction_date IS NULL, 'has_date', NULL)
        ]
    FROM judged_transactions WHERE survives
)
SELECT
    table_name, row_key, clean_text,
    if(row_key IS NULL, 'has_key', list_any_value(verdicts)) AS failed_rule,
    (list_count(verdicts) + (row_key IS NULL)::INT)::INT AS broken_rules
FROM checked
UNION ALL
SELECT 'risk_labels', customer_id, NULL, NULL, 0 FROM risk_labels
