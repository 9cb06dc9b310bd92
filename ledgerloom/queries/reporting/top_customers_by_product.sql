-- uses: cent_balances, silver_customers
SELECT
    product,
    row_number() OVER (PARTITION BY product ORDER BY sum(balance) DESC, customer_id)::INTEGER
        AS position,
    customer_id, first_name, last_name,
    sum(balance)::DECIMAL(28, 2) AS product_balance,
    count(*) AS account_count
FROM (SELECT *, lower(trim(account_type, ' ')) AS product FROM cent_balances)
JOIN silver_customers USING (customer_id)
GROUP BY product, customer_id, first_name, last_name
QUALIFY position <= 5
