-- uses: judged_customers
SELECT * EXCLUDE (survives, standardized, is_valid) REPLACE (standardized AS email)
FROM judged_customers
WHERE survives AND is_valid
