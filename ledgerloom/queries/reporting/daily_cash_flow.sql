-- uses: ledger_postings
SELECT
    *,
    sum(net_flow) OVER (ORDER BY movement_date RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(28, 2)
        AS net_flow_7d,
    sum(net_flow) OVER (ORDER BY movement_date)::DECIMAL(28, 2) AS cumulative_net_flow
FROM (
    SELECT
        transaction_date::DATE AS movement_date,
        sum(greatest(signed_amount, 0))::DECIMAL(28, 2) AS credit_total,
        sum(greatest(-signed_amount, 0))::DECIMAL(28, 2) AS debit_total,
        sum(signed_amount)::DECIMAL(28, 2) AS net_flow
    FROM ledger_postings
    GROUP BY movement_date
)
