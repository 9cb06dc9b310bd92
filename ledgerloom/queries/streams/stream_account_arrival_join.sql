SELECT
    pair.*,
    account_arrived_at,
    CASE
        WHEN account_arrived_at IS NULL THEN 'orphan'
        WHEN account_arrived_at <= arrived_at THEN 'known'
        ELSE 'waited'
    END AS status
FROM (
    SELECT transaction_id, account_id, min(ingestion_timestamp) AS arrived_at
    FROM raw_transactions
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL
) AS pair
LEFT JOIN (
    SELECT account_id, min(ingestion_timestamp) AS account_arrived_at FROM raw_accounts GROUP BY ALL
) AS account
    ON account.account_id = pair.account_id
    AND account_arrived_at <= arrived_at + INTERVAL 168 HOURS
