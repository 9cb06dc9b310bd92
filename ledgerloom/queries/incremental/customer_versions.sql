-- uses: silver_customers, batched_customer_changes
-- The customer table in every version, when the feed is merged by batches.
WITH events AS (
    SELECT *, 0::BIGINT AS version FROM silver_customers
    UNION ALL BY NAME
    SELECT * FROM batched_customer_changes
),
states AS (
    SELECT
        customer_id, first_name, email, version AS since,
        first_value(events) OVER life AS origin,
        coalesce(lead(version) OVER life, max(version) OVER () + 1) AS until
    FROM events
    WINDOW life AS (
        PARTITION BY customer_id, CASE WHEN customer_id IS NULL THEN change_id END ORDER BY version
    )
)
SELECT
    customer_id, first_name, origin.last_name, email, origin.address, origin.created_at,
    origin.ingestion_timestamp, origin.source_file, unnest(range(since, until)) AS version
FROM states
