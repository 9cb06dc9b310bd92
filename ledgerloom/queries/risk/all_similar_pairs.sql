-- uses: silver_customers
-- Every pair of similar customers, by brute force.
WITH texts AS (
    SELECT
        customer_id,
        trim(regexp_replace(
            lower(concat_ws(' ', first_name, last_name, address)), '[ \t\r\n]+', ' ', 'g'
        ), ' ') AS text
    FROM silver_customers
    WHERE customer_id IS NOT NULL AND regexp_matches(address, '\S')
),
pieces AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (
        SELECT DISTINCT
            customer_id, unnest([text[i:i + 2] FOR i IN range(1, length(text) - 1)]) AS piece
        FROM texts
    )
)
SELECT
    a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM pieces AS a JOIN pieces AS b ON a.piece = b.piece AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
HAVING similarity >= 0.8
