-- uses: landed_records
SELECT
    fields[1] AS customer_id, fields[2] AS first_name, fields[3] AS last_name, fields[4] AS email,
    fields[5] AS address, dates[6] AS created_at, file_name AS source_file
FROM landed_records
WHERE folder = 'customers'
