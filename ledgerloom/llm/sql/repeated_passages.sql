-- One row per byte, with the 50 bytes from there on, all in hex.
WITH places AS (
    SELECT doc_id, unnest(stretches) AS stretch, generate_subscripts(stretches, 1) AS place
    FROM (
        SELECT doc_id, [digits[2 * n + 1 : 2 * n + 100] FOR n IN range(strlen(text))] AS stretches
        FROM (SELECT *, encode(hex(encode(text))) AS digits FROM documents)
    )
),
repeats AS (
    SELECT
        doc_id, place, decode(stretch[1:2]) AS byte,
        octet_length(stretch) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY stretch) AS is_repeat
    FROM places
),
covered AS (
    SELECT
        *,
        bool_or(is_repeat) OVER (own ROWS 49 PRECEDING) AS goes,
        bool_or(is_repeat) OVER (own ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS last_goes
    FROM repeats
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
    count(*) FILTER (goes AND last_goes IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
