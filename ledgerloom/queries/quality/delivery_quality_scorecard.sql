-- uses: judged_rows
SELECT
    table_name, source_file,
    count(*) AS row_count,
    count(*) FILTER (row_key IS NULL) AS null_key_rows,
    count(row_key) - count(DISTINCT row_key) AS repeated_key_rows,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    invalid_rows / row_count AS invalid_share
FROM judged_rows
GROUP BY table_name, source_file
