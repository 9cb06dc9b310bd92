-- uses: landed_transactions
SELECT
    source_file, min(version)::BIGINT AS added_in_version, count(*) AS row_count,
    count(DISTINCT transaction_id) AS id_count
FROM (
    SELECT source_file, transaction_id, 0 AS version FROM raw_transactions
    UNION ALL
    SELECT source_file, transaction_id, 1 FROM landed_transactions
    WHERE source_file NOT IN (SELECT source_file FROM raw_transactions)
)
GROUP BY source_file
