-- uses: ledger_postings
SELECT transaction_id, account_id, transaction_type, amount, median_amount, account_postings
FROM ledger_postings
JOIN (
    SELECT
        account_id,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
        count(*) AS account_postings
    FROM ledger_postings
    GROUP BY account_id
) USING (account_id)
WHERE account_postings >= 10 AND amount > 5 * median_amount
