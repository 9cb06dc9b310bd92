-- uses: landed_lines
-- Each record with its file's header, and every field read as a number, a date and a time.
SELECT
    record.*,
    header.fields AS header,
    [
        CASE WHEN regexp_full_match(
            field, '(?i)\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|infinity)|nan)\s*'
        ) THEN try_cast(field AS DOUBLE) END
        FOR field IN record.fields
    ] AS numbers,
    [
        CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d') THEN try_cast(field AS DATE) END
        FOR field IN record.fields
    ] AS dates,
    [
        CASE WHEN regexp_full_match(field, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(field AS TIMESTAMP) END
        FOR field IN record.fields
    ] AS times
FROM landed_lines AS record
JOIN landed_lines AS header USING (folder, file_name)
WHERE record.line_no > 1 AND header.line_no = 1
