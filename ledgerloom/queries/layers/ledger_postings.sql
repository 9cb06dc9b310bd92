-- uses: silver_transactions
-- Going through text makes the cast follow the amount's decimal digits.
SELECT *, CASE WHEN transaction_type = 'Debit' THEN -amount ELSE amount END AS signed_amount
FROM (
    SELECT
        transaction_id,
        account_id,
        CASE WHEN amount < 1e12 THEN try_cast(amount::VARCHAR AS DECIMAL(18, 2)) END AS amount,
        CASE lower(trim(transaction_type, ' '))
            WHEN 'credit' THEN 'Credit' WHEN 'debit' THEN 'Debit'
        END AS transaction_type,
        transaction_date
    FROM silver_transactions
)
WHERE amount > 0 AND COLUMNS(*) IS NOT NULL
