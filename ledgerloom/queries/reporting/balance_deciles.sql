-- uses: cent_balances, silver_customers
WITH balances AS (
    SELECT customer_id, coalesce(sum(balance), 0)::DECIMAL(28, 2) AS balance
    FROM silver_customers LEFT JOIN cent_balances USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
ranked AS (
    SELECT
        balance,
        10 * (row_number() OVER (ORDER BY balance DESC, customer_id) - 1) // count(*) OVER () + 1
            AS tenth
    FROM balances
)
SELECT
    tenth::INTEGER AS decile,
    count(*) AS customer_count,
    min(balance) AS min_balance,
    max(balance) AS max_balance,
    sum(balance)::DECIMAL(28, 2) AS total_balance,
    sum(balance)::DOUBLE / nullif(sum(sum(balance)) OVER (), 0) AS balance_share,
    sum(sum(balance)) OVER (ORDER BY tenth)::DOUBLE / nullif(sum(sum(balance)) OVER (), 0)
        AS cumulative_share
FROM ranked
GROUP BY tenth
