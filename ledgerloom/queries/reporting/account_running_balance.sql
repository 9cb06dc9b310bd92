-- uses: ledger_postings
SELECT
    transaction_id, account_id, transaction_date, signed_amount,
    row_number() OVER account AS line_no,
    sum(signed_amount) OVER account::DECIMAL(28, 2) AS running_balance
FROM ledger_postings
WINDOW account AS (PARTITION BY account_id ORDER BY transaction_date, transaction_id)
