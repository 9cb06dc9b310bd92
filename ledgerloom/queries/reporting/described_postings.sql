-- uses: ledger_postings, silver_accounts, silver_customers
-- What the star schema shows of each posting, apart from its surrogate keys.
SELECT
    transaction_id, signed_amount,
    transaction_date::DATE AS calendar_date,
    isodow(transaction_date)::INTEGER AS weekday,
    account.account_id, account_type, customer.customer_id, email
FROM ledger_postings AS posting
LEFT JOIN silver_accounts AS account ON account.account_id = posting.account_id
LEFT JOIN silver_customers AS customer ON customer.customer_id = account.customer_id
