-- Every bronze row, whether it survives among its copies, and whether it is valid.
-- Descending order puts nulls last.
SELECT
    *,
    row_number() OVER (
        PARTITION BY account_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, customer_id DESC, account_type DESC,
            current_balance DESC, opened_at DESC
    ) = 1 AS survives,
    CASE WHEN regexp_full_match(
        current_balance, '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|infinity)|nan)\s*'
    ) THEN try_cast(current_balance AS DOUBLE) END AS standardized,
    coalesce(standardized >= 0, false) AS is_valid
FROM raw_accounts
