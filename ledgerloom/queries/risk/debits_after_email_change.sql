-- uses: customer_states, silver_accounts, ledger_postings
SELECT
    change_id, customer_id, changed_at,
    count(*) AS debit_count,
    sum(amount)::DECIMAL(28, 2) AS debit_total,
    min(transaction_date) AS first_debit_at
FROM (
    SELECT * FROM customer_states
    QUALIFY lower(trim(email, ' ')) IS DISTINCT FROM
        lag(lower(trim(email, ' '))) OVER (PARTITION BY customer_id ORDER BY step)
)
JOIN silver_accounts USING (customer_id)
JOIN ledger_postings USING (account_id)
WHERE transaction_type = 'Debit'
    AND transaction_date >= changed_at AND transaction_date < changed_at + INTERVAL 24 HOURS
GROUP BY change_id, customer_id, changed_at
