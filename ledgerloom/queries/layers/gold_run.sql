-- uses: gold_customer_360, gold_daily_movements
WITH marts(table_name, row_count, item_count) AS (
    SELECT 'gold_customer_360', count(*), sum(number_of_accounts) FROM gold_customer_360
    UNION ALL
    SELECT 'gold_daily_movements', count(*), sum(transaction_count) FROM gold_daily_movements
)
SELECT
    2 AS attempt, table_name, 'written' AS status, row_count,
    coalesce(item_count, 0)::BIGINT AS item_count
FROM marts
UNION ALL
SELECT 1, table_name, 'aborted', 0, 0 FROM marts
