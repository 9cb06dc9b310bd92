-- uses: gold_customer_360, silver_accounts, ledger_postings
SELECT
    customer_id, total_balance, number_of_accounts,
    count(transaction_id) AS posting_count,
    sum(greatest(signed_amount, 0))::DECIMAL(28, 2) AS credit_total,
    sum(greatest(-signed_amount, 0))::DECIMAL(28, 2) AS debit_total,
    count(DISTINCT account_id) AS active_accounts,
    count(DISTINCT transaction_date::DATE) AS active_days,
    max(transaction_date) AS last_posting_at
FROM gold_customer_360
LEFT JOIN (FROM ledger_postings JOIN silver_accounts USING (account_id)) USING (customer_id)
GROUP BY customer_id, total_balance, number_of_accounts
