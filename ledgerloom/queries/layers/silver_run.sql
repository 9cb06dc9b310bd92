-- uses: judged_rows
SELECT
    table_name,
    CASE WHEN table_name = 'cards' THEN 'skipped' ELSE 'written' END AS status,
    count(survives) AS bronze_rows,
    count(*) FILTER (NOT survives) AS duplicate_rows,
    count(*) FILTER (survives AND NOT is_valid) AS invalid_rows,
    count(*) FILTER (survives AND is_valid) AS silver_rows
FROM (VALUES ('customers'), ('cards'), ('accounts'), ('transactions')) AS tables(table_name)
LEFT JOIN judged_rows USING (table_name)
GROUP BY table_name
