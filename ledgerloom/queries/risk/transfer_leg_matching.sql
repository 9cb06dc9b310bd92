-- uses: ledger_postings
WITH legs AS (
    SELECT * FROM ledger_postings QUALIFY count(*) OVER (PARTITION BY transaction_date, amount) = 2
)
SELECT
    debit.transaction_id AS debit_transaction_id,
    credit.transaction_id AS credit_transaction_id,
    debit.account_id AS from_account_id,
    credit.account_id AS to_account_id,
    amount, transaction_date
FROM legs AS debit JOIN legs AS credit USING (transaction_date, amount)
WHERE debit.transaction_type = 'Debit' AND credit.transaction_type = 'Credit'
    AND debit.account_id <> credit.account_id
