-- uses: silver_transactions, landed_transactions, clean_landed_transactions
SELECT
    strftime(transaction_date, '%Y-%m-%d') AS movement_date,
    transaction_type,
    sum(amount) AS daily_total_amount,
    count(transaction_id) AS transaction_count
FROM (
    SELECT earlier.* FROM silver_transactions AS earlier
    ANTI JOIN landed_transactions AS landed
        ON earlier.transaction_id IS NOT DISTINCT FROM landed.transaction_id
    UNION ALL BY NAME
    SELECT * FROM clean_landed_transactions
)
GROUP BY ALL
