-- uses: customer_states
SELECT
    customer_id,
    row_number() OVER life::INTEGER AS state_no,
    email, first_name,
    changed_at AS valid_from,
    lead(changed_at) OVER life AS valid_to,
    lead(step) OVER life IS NULL AS is_current
FROM (
    SELECT * FROM customer_states
    QUALIFY [email, first_name] IS DISTINCT FROM
        lag([email, first_name]) OVER (PARTITION BY customer_id ORDER BY step)
)
WINDOW life AS (PARTITION BY customer_id ORDER BY step)
