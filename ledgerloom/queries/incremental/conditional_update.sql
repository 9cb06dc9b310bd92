-- uses: silver_accounts
SELECT * REPLACE (
    CASE WHEN current_balance = 0 AND opened_at < DATE '2025-01-01'
        THEN 'Closed' ELSE account_type END AS account_type
)
FROM silver_accounts
