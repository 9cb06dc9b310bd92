-- Every bronze row, whether it survives among its copies, and whether it is valid.
-- Descending order puts nulls last.
SELECT
    *,
    row_number() OVER (
        PARTITION BY customer_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, first_name DESC, last_name DESC,
            email DESC, address DESC, created_at DESC
    ) = 1 AS survives,
    lower(trim(email, ' ')) AS standardized,
    coalesce(contains(email, '@'), false) AS is_valid
FROM raw_customers
