-- uses: judged_transactions, gold_daily_movements
WITH early AS (
    SELECT * FROM judged_transactions
    WHERE ingestion_timestamp < TIMESTAMP '2025-12-01'
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, account_id DESC, amount DESC,
            transaction_type DESC, transaction_date DESC
    ) = 1
)
SELECT movement_date, transaction_type, max(COLUMNS('^(old|new)_.*'))
FROM (
    SELECT
        strftime(transaction_date, '%Y-%m-%d') AS movement_date, transaction_type,
        sum(standardized) AS old_total_amount, count(transaction_id) AS old_count
    FROM early
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT * RENAME (daily_total_amount AS new_total_amount, transaction_count AS new_count)
    FROM gold_daily_movements
)
GROUP BY movement_date, transaction_type
