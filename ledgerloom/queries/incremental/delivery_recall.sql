-- uses: judged_transactions, silver_transactions
WITH remaining AS (
    FROM judged_transactions
    WHERE source_file NOT IN (
        SELECT source_file FROM raw_transactions
        WHERE strftime(ingestion_timestamp, '%Y-%m') = '2025-03'
    )
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, account_id DESC, amount DESC,
            transaction_type DESC, transaction_date DESC
    ) = 1
)
SELECT
    coalesce(earlier.transaction_id, later.transaction_id) AS transaction_id,
    CASE
        WHEN later.source_file IS NULL THEN 'removed'
        WHEN earlier.source_file IS NULL THEN 'revived'
        WHEN earlier.source_file <> later.source_file THEN 'reverted'
        ELSE 'kept'
    END AS effect,
    later.account_id, later.standardized AS amount, later.transaction_type,
    later.transaction_date, later.source_file
FROM silver_transactions AS earlier
FULL JOIN remaining AS later ON earlier.transaction_id IS NOT DISTINCT FROM later.transaction_id
