-- uses: orphan_rows, silver_customers, silver_accounts
SELECT table_name, parent_key, min(known_key) AS suggested_key, count(*) AS orphan_rows
FROM orphan_rows
JOIN (
    SELECT 'accounts' AS child_table, customer_id AS known_key FROM silver_customers
    UNION ALL
    SELECT 'transactions', account_id FROM silver_accounts
) ON child_table = table_name AND lower(trim(known_key, ' ')) = lower(trim(parent_key, ' '))
GROUP BY table_name, parent_key
HAVING count(DISTINCT known_key) = 1
