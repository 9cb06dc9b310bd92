-- uses: landed_records
SELECT
    fields[1] AS account_id, fields[2] AS customer_id, fields[3] AS account_type,
    fields[4] AS current_balance, dates[5] AS opened_at, file_name AS source_file
FROM landed_records
WHERE folder = 'accounts'
