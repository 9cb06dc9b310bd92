-- uses: landed_records
SELECT
    table_name,
    CASE WHEN table_name IN (SELECT folder FROM landing_lines) THEN 'loaded' ELSE 'skipped' END
        AS status,
    count(file_name) AS row_count,
    count(DISTINCT file_name) AS file_count
FROM (VALUES ('customers'), ('cards'), ('accounts'), ('transactions')) AS sources(table_name)
LEFT JOIN landed_records ON folder = table_name
GROUP BY table_name
