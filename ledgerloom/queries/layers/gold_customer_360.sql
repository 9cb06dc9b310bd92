-- uses: silver_customers, silver_accounts
SELECT
    silver_customers.*,
    coalesce(nullif(balance, 'NaN'::DOUBLE), 0) AS total_balance,
    coalesce(accounts, 0) AS number_of_accounts
FROM silver_customers
LEFT JOIN (
    SELECT customer_id, sum(current_balance) AS balance, count(account_id) AS accounts
    FROM silver_accounts
    GROUP BY customer_id
) USING (customer_id)
