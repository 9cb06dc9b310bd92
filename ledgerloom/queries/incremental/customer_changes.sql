-- The customer feed with each change once and its sign-up day as a date.
SELECT DISTINCT * REPLACE (
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d') THEN try_cast(created_at AS DATE) END
        AS created_at
)
FROM customer_updates
