-- uses: judged_accounts
SELECT
    month, account_type,
    count(*) AS account_count,
    sum(
        CASE WHEN standardized < 1e12 THEN standardized::VARCHAR::DECIMAL(18, 2) ELSE 0 END
    )::DECIMAL(28, 2) AS total_balance
FROM (
    SELECT *
    FROM (SELECT DISTINCT date_trunc('month', ingestion_timestamp)::DATE AS month FROM raw_accounts)
    JOIN judged_accounts ON ingestion_timestamp < month + INTERVAL 1 MONTH
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY month, account_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, customer_id DESC, account_type DESC,
            current_balance DESC, opened_at DESC
    ) = 1
)
GROUP BY month, account_type
