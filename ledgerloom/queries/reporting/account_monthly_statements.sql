-- uses: ledger_postings
WITH dated AS (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM ledger_postings),
months AS (
    SELECT account_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
    GROUP BY account_id
),
totals AS (
    SELECT
        account_id, month,
        count(transaction_id) AS posting_count,
        sum(greatest(signed_amount, 0))::DECIMAL(28, 2) AS credit_total,
        sum(greatest(-signed_amount, 0))::DECIMAL(28, 2) AS debit_total
    FROM months LEFT JOIN dated USING (account_id, month)
    GROUP BY account_id, month
)
SELECT
    *,
    (sum(credit_total - debit_total) OVER account - credit_total + debit_total)::DECIMAL(28, 2)
        AS opening_balance,
    sum(credit_total - debit_total) OVER account::DECIMAL(28, 2) AS closing_balance
FROM totals
WINDOW account AS (PARTITION BY account_id ORDER BY month)
