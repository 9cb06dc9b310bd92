-- uses: landed_lines
WITH declared(folder, names) AS (
    VALUES
        ('customers', ['customer_id', 'first_name', 'last_name', 'email', 'address', 'created_at']),
        ('accounts', ['account_id', 'customer_id', 'account_type', 'current_balance', 'opened_at']),
        ('transactions',
            ['transaction_id', 'account_id', 'amount', 'transaction_type', 'transaction_date'])
),
positions AS (
    SELECT *, unnest(generate_series(1, greatest(len(names), len(fields))))::INTEGER AS position
    FROM landed_lines JOIN declared USING (folder)
    WHERE line_no = 1
)
SELECT
    folder, file_name, position, names[position] AS expected_name, fields[position] AS found_name,
    CASE
        WHEN expected_name IS NULL THEN 'extra'
        WHEN found_name IS NULL THEN 'missing'
        WHEN lower(expected_name) = lower(found_name) THEN 'case'
        ELSE 'renamed'
    END AS drift
FROM positions
WHERE expected_name IS DISTINCT FROM found_name
