-- uses: ledger_postings
SELECT
    transaction_id, account_id, transaction_date,
    count(*) OVER last_hour AS debits_in_hour,
    sum(amount) OVER last_hour::DECIMAL(28, 2) AS amount_in_hour
FROM ledger_postings
WHERE transaction_type = 'Debit'
WINDOW last_hour AS (
    PARTITION BY account_id ORDER BY transaction_date RANGE INTERVAL 3600 SECONDS PRECEDING
)
QUALIFY debits_in_hour >= 5
