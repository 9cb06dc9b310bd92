-- uses: judged_accounts, silver_accounts
-- The account dimension after two loads, apart from its surrogate keys.
WITH loads AS (
    SELECT account_id, customer_id, account_type, opened_at, 1 AS load_no
    FROM judged_accounts
    WHERE ingestion_timestamp < TIMESTAMP '2025-07-01'
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY account_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, customer_id DESC, account_type DESC,
            current_balance DESC, opened_at DESC
    ) = 1
    UNION ALL
    SELECT account_id, customer_id, account_type, opened_at, 2 FROM silver_accounts
)
SELECT
    * EXCLUDE load_no,
    min(load_no) OVER account = 1 AS in_first_load,
    load_no = 2 AS is_active
FROM loads
WHERE account_id IS NOT NULL
WINDOW account AS (PARTITION BY account_id)
QUALIFY load_no = max(load_no) OVER account
