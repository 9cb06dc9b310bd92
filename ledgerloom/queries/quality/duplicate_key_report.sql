-- uses: judged_rows
SELECT
    table_name, row_key,
    count(*) AS copies,
    count(DISTINCT content) AS variants,
    min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen,
    bool_or(survives AND NOT is_valid) AND bool_or(is_valid) AS lost_valid_copy
FROM judged_rows
GROUP BY table_name, row_key
HAVING copies > 1
