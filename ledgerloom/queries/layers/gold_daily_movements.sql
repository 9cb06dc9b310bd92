-- uses: silver_transactions
SELECT
    strftime(transaction_date, '%Y-%m-%d') AS movement_date,
    transaction_type,
    sum(amount) AS daily_total_amount,
    count(transaction_id) AS transaction_count
FROM silver_transactions
GROUP BY ALL
