-- uses: landed_lines, landed_records
SELECT
    folder, file_name, position::INTEGER AS position, column_name,
    CASE
        WHEN count(fields[position]) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(fields[position], '[+-]?\d{1,18}')) THEN 'bigint'
        WHEN count(numbers[position]) = count(fields[position]) THEN 'double'
        WHEN count(dates[position]) = count(fields[position]) THEN 'date'
        WHEN count(dates[position]) + count(times[position]) = count(fields[position])
            THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(fields[position]) AS value_count
FROM (
    SELECT
        folder, file_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS position
    FROM landed_lines
    WHERE line_no = 1
)
LEFT JOIN landed_records USING (folder, file_name)
GROUP BY folder, file_name, position, column_name
