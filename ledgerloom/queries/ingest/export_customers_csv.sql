-- uses: silver_customers
SELECT
    nullif(regexp_replace(COLUMNS(* EXCLUDE created_at), '\r\n|\r|\n', ', ', 'g'), '') AS "\0",
    created_at
FROM (SELECT * EXCLUDE (ingestion_timestamp, source_file) FROM silver_customers)
