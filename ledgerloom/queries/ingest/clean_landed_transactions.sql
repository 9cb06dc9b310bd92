-- uses: landed_records
SELECT
    fields[1] AS transaction_id, fields[2] AS account_id, numbers[3] AS amount,
    fields[4] AS transaction_type, times[5] AS transaction_date, file_name AS source_file
FROM landed_records
WHERE folder = 'transactions'
QUALIFY numbers[3] > 0 AND row_number() OVER (
    PARTITION BY fields[1]
    ORDER BY file_name DESC, fields[2] DESC, fields[3] DESC, fields[4] DESC, times[5] DESC
) = 1
