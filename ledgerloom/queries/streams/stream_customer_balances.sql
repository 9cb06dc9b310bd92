-- uses: silver_customers, account_cdc_apply
SELECT
    customer_id,
    coalesce(nullif(sum(current_balance), 'NaN'::DOUBLE), 0) AS total_balance,
    count(account_id) AS number_of_accounts
FROM silver_customers LEFT JOIN account_cdc_apply USING (customer_id)
GROUP BY customer_id
