-- uses: landed_records
SELECT
    fields[1] AS transaction_id, fields[2] AS account_id, fields[3] AS amount,
    fields[4] AS transaction_type, times[5] AS transaction_date,
    fields[list_position(header, 'channel')] AS channel, file_name AS source_file,
    1::BIGINT AS version
FROM landed_records
WHERE folder = 'transactions'
