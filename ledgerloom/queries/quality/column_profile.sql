-- uses: silver_customers, silver_accounts, silver_transactions
WITH profiles AS (
    SELECT 'customers' AS table_name, {
        'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
        'least': min(COLUMNS(*))::VARCHAR, 'greatest': max(COLUMNS(*))::VARCHAR
    } AS "\0" FROM silver_customers
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, {
        'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
        'least': min(COLUMNS(*))::VARCHAR, 'greatest': max(COLUMNS(*))::VARCHAR
    } AS "\0" FROM silver_accounts
    UNION ALL BY NAME
    SELECT 'transactions' AS table_name, {
        'type': typeof(min(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
        'least': min(COLUMNS(*))::VARCHAR, 'greatest': max(COLUMNS(*))::VARCHAR
    } AS "\0" FROM silver_transactions
)
SELECT
    table_name, column_name, p.rows AS row_count, p.rows - p.filled AS null_count,
    CASE WHEN p.type = 'VARCHAR' THEN p.least END AS min_text,
    CASE WHEN p.type = 'VARCHAR' THEN p.greatest END AS max_text,
    CASE WHEN p.type = 'DOUBLE' THEN try_cast(p.least AS DOUBLE) END AS min_number,
    CASE WHEN p.type = 'DOUBLE' THEN try_cast(p.greatest AS DOUBLE) END AS max_number,
    CASE WHEN p.type IN ('DATE', 'TIMESTAMP') THEN try_cast(p.least AS TIMESTAMP) END AS min_time,
    CASE WHEN p.type IN ('DATE', 'TIMESTAMP') THEN try_cast(p.greatest AS TIMESTAMP) END AS max_time
FROM (UNPIVOT profiles ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE p)
