-- uses: batched_customer_changes, customer_versions
SELECT
    batch_no,
    (SELECT count(*) FROM customer_updates WHERE batch_no = batch.batch_no) AS delivered_rows,
    source_rows,
    updated_rows,
    source_rows - updated_rows AS inserted_rows,
    (SELECT count(*) FROM customer_versions WHERE version = batch.version - 1) - updated_rows
        AS copied_rows,
    (SELECT count(*) FROM customer_versions WHERE version = batch.version) AS output_rows
FROM (
    SELECT batch_no, change.version, count(*) AS source_rows, count(known.version) AS updated_rows
    FROM batched_customer_changes AS change
    LEFT JOIN customer_versions AS known
        ON known.customer_id = change.customer_id AND known.version = change.version - 1
    GROUP BY ALL
) AS batch
