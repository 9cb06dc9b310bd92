-- uses: customer_versions
SELECT version, customer_id, email, first_name, last_name FROM customer_versions
