-- uses: ledger_postings, silver_accounts
SELECT
    grouping(month, account_type, transaction_type)::INTEGER AS rollup_level,
    month, account_type, transaction_type,
    count(*) AS posting_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    count(DISTINCT account_id) AS account_count
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM ledger_postings)
LEFT JOIN silver_accounts USING (account_id)
GROUP BY CUBE (month, account_type, transaction_type)
HAVING count(*) > 0
