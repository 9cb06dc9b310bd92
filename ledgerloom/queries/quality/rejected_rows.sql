-- uses: judged_rows
SELECT
    table_name, row_key, checked_value,
    CASE
        WHEN NOT survives THEN 'duplicate'
        WHEN checked_value IS NULL THEN 'missing_value'
        ELSE failure
    END AS reason,
    ingestion_timestamp, source_file
FROM judged_rows
WHERE NOT (survives AND is_valid)
