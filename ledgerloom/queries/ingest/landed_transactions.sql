-- uses: landed_records
SELECT
    fields[1] AS transaction_id, fields[2] AS account_id, fields[3] AS amount,
    fields[4] AS transaction_type, times[5] AS transaction_date, file_name AS source_file
FROM landed_records
WHERE folder = 'transactions'
