-- uses: customer_batches_resume
WITH stages AS (
    SELECT
        count(DISTINCT batch_no) AS batches,
        batches - batches // 2 AS lost,
        unnest(['restored', 'rebuilt']) AS stage
    FROM customer_updates
)
SELECT
    stage, customer_id, first_name, last_name, email, created_at,
    batches + 1 + lost + if(stage = 'rebuilt', 1 + batches, 0) AS version,
    if(stage = 'rebuilt', batches, lost) AS replayed_batches
FROM stages JOIN customer_batches_resume AS final ON final.version = batches
