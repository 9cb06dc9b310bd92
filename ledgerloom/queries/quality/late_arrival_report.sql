-- uses: silver_transactions
SELECT
    movement_date,
    count(*) AS transaction_count,
    count(*) FILTER (lag_days > 1) AS late_count,
    max(lag_days) AS max_lag_days,
    list(lag_days ORDER BY lag_days)[(count(*) * 95 + 99) // 100] AS p95_lag_days
FROM (
    SELECT
        clean.transaction_date::DATE AS movement_date,
        (min(copy.ingestion_timestamp)::DATE - movement_date)::INTEGER AS lag_days
    FROM silver_transactions AS clean
    JOIN raw_transactions AS copy USING (transaction_id)
    WHERE clean.transaction_date IS NOT NULL
    GROUP BY transaction_id, movement_date
)
GROUP BY movement_date
