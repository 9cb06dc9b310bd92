-- uses: silver_accounts
WITH latest AS (
    SELECT DISTINCT * REPLACE (
        CASE WHEN regexp_full_match(
            current_balance, '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|infinity)|nan)\s*'
        ) THEN try_cast(current_balance AS DOUBLE) END AS current_balance
    )
    FROM account_updates
    WHERE account_id IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY change_id = max(change_id) OVER (PARTITION BY account_id)
)
SELECT
    account_id, customer_id, account_type, current_balance, opened_at, change_id AS last_change_id
FROM latest
WHERE op <> 'D' AND current_balance >= 0
UNION ALL
SELECT account_id, customer_id, account_type, current_balance, opened_at, NULL
FROM silver_accounts ANTI JOIN latest USING (account_id)
