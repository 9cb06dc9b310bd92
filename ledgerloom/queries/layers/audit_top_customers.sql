-- uses: gold_customer_360
SELECT
    row_number() OVER (ORDER BY total_balance DESC, customer_id NULLS LAST)::INTEGER AS position,
    customer_id, first_name, last_name, total_balance, number_of_accounts
FROM gold_customer_360
QUALIFY position <= 5
