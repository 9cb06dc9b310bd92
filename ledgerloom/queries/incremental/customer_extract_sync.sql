-- uses: silver_customers, landed_customers
WITH sent AS (
    SELECT * REPLACE (lower(trim(email, ' ')) AS email)
    FROM landed_customers AS landed
    QUALIFY contains(landed.email, '@') AND row_number() OVER (
        PARTITION BY customer_id
        ORDER BY source_file DESC, first_name DESC, last_name DESC, landed.email DESC,
            address DESC, created_at DESC
    ) = 1
)
SELECT
    coalesce(held.customer_id, sent.customer_id) AS customer_id,
    CASE
        WHEN held.source_file IS NULL THEN 'inserted'
        WHEN sent.source_file IS NULL THEN 'deleted'
        WHEN (held.first_name, held.last_name, held.email, held.address, held.created_at)
            IS DISTINCT FROM
            (sent.first_name, sent.last_name, sent.email, sent.address, sent.created_at)
            THEN 'updated'
        ELSE 'unchanged'
    END AS action,
    sent.first_name, sent.last_name, sent.email, sent.address, sent.created_at,
    if(action = 'unchanged', held.source_file, sent.source_file) AS source_file
FROM silver_customers AS held
FULL JOIN sent ON held.customer_id IS NOT DISTINCT FROM sent.customer_id
