-- uses: ledger_postings
SELECT
    transaction_id, account_id, amount, transaction_date,
    lag(transaction_id) OVER alike AS previous_transaction_id,
    (epoch_us(transaction_date) - epoch_us(lag(transaction_date) OVER alike)) / 1e6 AS gap_seconds
FROM ledger_postings
WHERE transaction_type = 'Debit'
WINDOW alike AS (PARTITION BY account_id, amount ORDER BY transaction_date, transaction_id)
QUALIFY gap_seconds <= 60
