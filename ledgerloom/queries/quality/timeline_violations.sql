-- uses: silver_customers, silver_accounts, silver_transactions
SELECT
    'opened_before_signup' AS rule, account_id AS row_key, opened_at AS row_date,
    created_at AS limit_date
FROM silver_accounts JOIN silver_customers USING (customer_id)
WHERE opened_at < created_at
UNION ALL
SELECT 'posted_before_opening', transaction_id, transaction_date::DATE, opened_at
FROM silver_transactions JOIN silver_accounts USING (account_id)
WHERE transaction_date::DATE < opened_at
UNION ALL
SELECT 'posted_after_load', transaction_id, transaction_date::DATE, ingestion_timestamp::DATE
FROM silver_transactions
WHERE transaction_date::DATE > ingestion_timestamp::DATE
