-- uses: judged_transactions
-- What silver would say of an id after each load that has it, against the last load before.
WITH moments AS (
    SELECT DISTINCT transaction_id, ingestion_timestamp AS moment FROM raw_transactions
),
states AS (
    FROM moments JOIN judged_transactions USING (transaction_id)
    WHERE ingestion_timestamp <= moment
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, moment
        ORDER BY ingestion_timestamp DESC, source_file DESC, account_id DESC, amount DESC,
            transaction_type DESC, transaction_date DESC
    ) = 1
)
SELECT
    later.transaction_id,
    CASE
        WHEN earlier.is_valid AND NOT later.is_valid THEN 'voided'
        WHEN NOT later.is_valid THEN NULL
        WHEN NOT earlier.is_valid THEN 'repaired'
        WHEN earlier.standardized <> later.standardized THEN 'amount'
        WHEN earlier.account_id IS DISTINCT FROM later.account_id THEN 'account'
        WHEN earlier.transaction_date IS DISTINCT FROM later.transaction_date THEN 'date'
        WHEN earlier.transaction_type IS DISTINCT FROM later.transaction_type THEN 'type'
    END AS correction,
    earlier.standardized AS old_amount,
    later.standardized AS new_amount,
    earlier.moment AS old_loaded_at,
    later.moment AS new_loaded_at
FROM states AS later
ASOF JOIN states AS earlier
    ON later.transaction_id = earlier.transaction_id AND later.moment > earlier.moment
WHERE correction IS NOT NULL
