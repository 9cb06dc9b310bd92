-- uses: judged_customers, judged_accounts, judged_transactions
-- Silver is rebuilt from all rows so far after each load, and nothing is carried over.
WITH loads(number, ends) AS (
    VALUES (1, TIMESTAMP '2025-04-01'), (2, '2025-07-01'), (3, '2025-10-01'), (4, 'infinity')
),
owners AS (
    SELECT number, customer_id, customer_id AS holder
    FROM loads JOIN judged_customers ON ingestion_timestamp < ends
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY number, customer_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, first_name DESC, last_name DESC,
            email DESC
    ) = 1
),
accounts AS (
    SELECT number, account_id, holder
    FROM loads JOIN judged_accounts ON ingestion_timestamp < ends
    LEFT JOIN owners USING (number, customer_id)
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY number, account_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, customer_id DESC, account_type DESC,
            current_balance DESC
    ) = 1
),
transactions AS (
    SELECT number, transaction_id, holder
    FROM loads JOIN judged_transactions ON ingestion_timestamp < ends
    LEFT JOIN accounts USING (number, account_id)
    QUALIFY is_valid AND row_number() OVER (
        PARTITION BY number, transaction_id
        ORDER BY ingestion_timestamp DESC, source_file DESC, account_id DESC, amount DESC
    ) = 1
),
states(table_name, number, row_key, holder, state) AS (
    SELECT 'accounts', *, if(holder IS NULL, 'held', 'kept') FROM accounts
    UNION ALL
    SELECT 'transactions', *, if(holder IS NULL, 'held', 'kept') FROM transactions
)
SELECT
    table_name, row_key,
    coalesce(max(state) FILTER (number = 1), 'absent') AS state_1,
    coalesce(max(state) FILTER (number = 2), 'absent') AS state_2,
    coalesce(max(state) FILTER (number = 3), 'absent') AS state_3,
    coalesce(max(state) FILTER (number = 4), 'absent') AS state_4,
    max(holder) FILTER (number = 4) AS customer_id
FROM states
GROUP BY table_name, row_key
