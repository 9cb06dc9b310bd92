-- uses: customer_changes, incremental_customer_load
SELECT
    change_id, customer_id, held.email AS stored_email, held.first_name AS stored_first_name,
    held.customer_id IS NOT NULL
        AND held.email IS NOT DISTINCT FROM change.email
        AND held.first_name IS NOT DISTINCT FROM change.first_name AS is_current,
    (SELECT count(*) FROM incremental_customer_load WHERE email = change.email) AS email_matches
FROM customer_changes AS change
LEFT JOIN incremental_customer_load AS held USING (customer_id)
