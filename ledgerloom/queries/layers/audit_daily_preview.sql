-- uses: gold_daily_movements
SELECT
    row_number() OVER (ORDER BY movement_date NULLS FIRST, transaction_type NULLS FIRST)::INTEGER
        AS position,
    *
FROM gold_daily_movements
QUALIFY position <= 5
