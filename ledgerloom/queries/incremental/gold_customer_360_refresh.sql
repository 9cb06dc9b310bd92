-- uses: gold_customer_360, incremental_customer_load, account_cdc_apply
SELECT
    fresh.*,
    stale.email AS old_email,
    stale.total_balance AS old_total_balance,
    stale.number_of_accounts AS old_number_of_accounts
FROM (
    SELECT
        customer_id, email,
        coalesce(nullif(sum(current_balance), 'NaN'::DOUBLE), 0) AS total_balance,
        count(account_id) AS number_of_accounts
    FROM incremental_customer_load LEFT JOIN account_cdc_apply USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, email
) AS fresh
LEFT JOIN gold_customer_360 AS stale USING (customer_id)
