-- uses: judged_accounts
SELECT * EXCLUDE (survives, standardized, is_valid) REPLACE (standardized AS current_balance)
FROM judged_accounts
WHERE survives AND is_valid
