-- uses: judged_transactions
SELECT
    transaction_date::DATE AS movement_date,
    count(*) AS bronze_rows,
    count(*) FILTER (NOT survives) AS duplicate_rows,
    count(*) FILTER (survives AND NOT is_valid) AS invalid_rows,
    count(*) FILTER (survives AND is_valid) AS silver_rows,
    count(transaction_id) FILTER (survives AND is_valid) AS gold_count,
    gold_count = silver_rows AS is_balanced
FROM judged_transactions
GROUP BY movement_date
