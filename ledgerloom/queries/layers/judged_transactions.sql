-- Every bronze row, whether it survives among its copies, and whether it is valid.
-- Descending order puts nulls last.
SELECT
    *,
    row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, account_id DESC, amount DESC,
            transaction_type DESC, transaction_date DESC
    ) = 1 AS survives,
    CASE WHEN regexp_full_match(
        amount, '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|infinity)|nan)\s*'
    ) THEN try_cast(amount AS DOUBLE) END AS standardized,
    coalesce(standardized > 0, false) AS is_valid
FROM raw_transactions
