-- uses: silver_customers, silver_accounts, ledger_postings
WITH members AS (
    SELECT
        customer_id,
        date_trunc('month', created_at)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM silver_customers
    WHERE customer_id IS NOT NULL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, transaction_date::DATE)::INTEGER AS months_since_signup,
    count(DISTINCT customer_id) AS active_customers,
    cohort_size,
    active_customers / cohort_size AS active_share
FROM members
JOIN silver_accounts USING (customer_id)
JOIN ledger_postings USING (account_id)
WHERE transaction_date >= cohort_month
GROUP BY cohort_month, months_since_signup, cohort_size
