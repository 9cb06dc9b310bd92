-- uses: judged_transactions
SELECT * EXCLUDE (survives, standardized, is_valid) REPLACE (standardized AS amount)
FROM judged_transactions
WHERE survives AND is_valid
