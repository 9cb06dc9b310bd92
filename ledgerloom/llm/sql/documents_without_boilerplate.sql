WITH lines AS (
    SELECT
        doc_id, source, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (
        SELECT
            *, string_split(text, chr(10)) AS parts,
            count(*) OVER (PARTITION BY source) AS host_pages
        FROM documents
    )
),
judged AS (
    SELECT
        *,
        count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS pages_with_line,
        bare <> '' AND pages_with_line >= 3 AND 50 * pages_with_line > host_pages AS goes
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare FROM lines)
)
SELECT
    doc_id, documents.source, count(line) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    CASE WHEN n_lines > 0 THEN
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')
    END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source
