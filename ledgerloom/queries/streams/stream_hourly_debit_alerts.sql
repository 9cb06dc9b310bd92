-- uses: judged_transactions
WITH timely AS (
    SELECT
        *,
        CASE WHEN standardized < 1e12 THEN try_cast(standardized::VARCHAR AS DECIMAL(18, 2)) END
            AS cents
    FROM judged_transactions
    WHERE ingestion_timestamp BETWEEN transaction_date AND transaction_date + INTERVAL 72 HOURS
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, account_id DESC, amount DESC,
            transaction_type DESC, transaction_date DESC
    ) = 1
)
SELECT
    account_id,
    date_trunc('hour', transaction_date) AS hour_start,
    count(*) AS debit_count,
    sum(cents)::DECIMAL(28, 2) AS debit_total
FROM timely
WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND cents > 0
    AND lower(trim(transaction_type, ' ')) = 'debit'
GROUP BY account_id, hour_start
HAVING debit_count >= 3
