-- uses: ledger_postings, transfer_leg_matching
WITH RECURSIVE arrivals(account_id, reached_at, is_source) AS (
    SELECT account_id, transaction_date, true
    FROM ledger_postings JOIN fraud_labels USING (transaction_id)
    WHERE is_fraud
    UNION
    SELECT to_account_id, transaction_date, false
    FROM arrivals
    JOIN transfer_leg_matching ON from_account_id = account_id AND transaction_date > reached_at
)
SELECT account_id, min(reached_at) AS reached_at, bool_or(is_source) AS is_source
FROM arrivals
GROUP BY account_id
