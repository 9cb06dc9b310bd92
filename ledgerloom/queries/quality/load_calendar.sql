-- uses: judged_rows
WITH loads AS (
    SELECT table_name, ingestion_timestamp::DATE AS load_date, count(*) AS loaded
    FROM judged_rows
    GROUP BY ALL
),
days AS (
    SELECT table_name, load_date, coalesce(loaded, 0) AS row_count
    FROM (
        SELECT
            table_name,
            unnest(generate_series(
                min(load_date), (SELECT max(load_date) FROM loads), INTERVAL 1 DAY
            ))::DATE AS load_date
        FROM loads
        GROUP BY table_name
    )
    LEFT JOIN loads USING (table_name, load_date)
)
SELECT
    today.table_name, today.load_date, today.row_count,
    CASE WHEN count(earlier.loaded) >= 3 THEN median(earlier.loaded) END AS usual_rows,
    CASE
        WHEN today.row_count = 0 THEN 'missing'
        WHEN today.row_count * 2 < usual_rows THEN 'low'
        WHEN today.row_count > usual_rows * 2 THEN 'high'
        ELSE 'usual'
    END AS status
FROM days AS today
LEFT JOIN loads AS earlier
    ON earlier.table_name = today.table_name
    AND today.load_date - earlier.load_date IN (7, 14, 21, 28, 35, 42)
GROUP BY today.table_name, today.load_date, today.row_count
