-- The lines that are not blank, numbered within their file and split into fields.
SELECT
    folder,
    file_name,
    line_text,
    line_no,
    regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
    [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(
            CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END
                || ',',
            '("(?:[^"]|"")*"|[^,]*),',
            1
        )
    ] AS fields
FROM (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS line_no
    FROM landing_lines
    WHERE trim(line_text, ' ') <> ''
)
