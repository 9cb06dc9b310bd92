-- uses: landed_records
SELECT
    folder, file_name, line_text,
    CASE
        WHEN NOT well_quoted OR len(fields) <> len(header) THEN 'field_count'
        WHEN fields[1] IS NULL THEN 'missing_key'
        WHEN folder = 'accounts' AND fields[4] NOTNULL AND numbers[4] ISNULL THEN 'bad_number'
        WHEN folder = 'transactions' AND fields[3] NOTNULL AND numbers[3] ISNULL THEN 'bad_number'
        WHEN folder = 'customers' AND fields[6] NOTNULL AND dates[6] ISNULL THEN 'bad_date'
        WHEN folder = 'accounts' AND fields[5] NOTNULL AND dates[5] ISNULL THEN 'bad_date'
        WHEN folder = 'transactions' AND fields[5] NOTNULL AND times[5] ISNULL THEN 'bad_date'
    END AS reason
FROM landed_records
WHERE folder IN ('customers', 'accounts', 'transactions') AND reason IS NOT NULL
