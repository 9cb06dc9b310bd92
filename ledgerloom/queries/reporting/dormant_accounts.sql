-- uses: silver_accounts, ledger_postings
SELECT
    account_id, customer_id, current_balance,
    max(transaction_date) AS last_posting_at,
    (DATE '2026-01-01' - coalesce(last_posting_at::DATE, opened_at))::INTEGER AS idle_days
FROM silver_accounts
LEFT JOIN (FROM ledger_postings WHERE transaction_date < TIMESTAMP '2026-01-01') USING (account_id)
WHERE account_id IS NOT NULL AND (opened_at IS NULL OR opened_at < DATE '2025-10-03')
GROUP BY account_id, customer_id, current_balance, opened_at
HAVING count(*) FILTER (transaction_date >= TIMESTAMP '2025-10-03') = 0
