-- uses: ledger_postings
SELECT
    date_trunc('month', transaction_date)::DATE AS month,
    count(*) AS posting_count,
    sum(greatest(signed_amount, 0))::DECIMAL(28, 2) AS credit_total,
    sum(greatest(-signed_amount, 0))::DECIMAL(28, 2) AS debit_total,
    min(transaction_date) AS first_posting_at,
    max(transaction_date) AS last_posting_at
FROM ledger_postings
GROUP BY month
