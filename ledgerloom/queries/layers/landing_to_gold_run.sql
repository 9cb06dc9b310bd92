-- uses: landed_customers, landed_records, clean_landed_transactions
WITH customers AS (
    SELECT customer_id FROM landed_customers
    QUALIFY contains(email, '@') AND row_number() OVER (
        PARTITION BY customer_id
        ORDER BY source_file DESC, first_name DESC, last_name DESC, email DESC
    ) = 1
),
accounts AS (
    SELECT fields[1] AS account_id, fields[2] AS customer_id, numbers[4] AS balance
    FROM landed_records
    WHERE folder = 'accounts'
    QUALIFY numbers[4] >= 0 AND row_number() OVER (
        PARTITION BY fields[1]
        ORDER BY file_name DESC, fields[2] DESC, fields[3] DESC, fields[4] DESC
    ) = 1
)
SELECT
    'gold_customer_360' AS table_name, customer_id AS row_key, NULL::VARCHAR AS transaction_type,
    coalesce(nullif(sum(balance), 'NaN'::DOUBLE), 0) AS total_amount,
    count(account_id) AS item_count
FROM customers LEFT JOIN accounts USING (customer_id)
GROUP BY customer_id
UNION ALL
SELECT
    'gold_daily_movements', strftime(transaction_date, '%Y-%m-%d'), transaction_type, sum(amount),
    count(transaction_id)
FROM clean_landed_transactions
GROUP BY ALL
