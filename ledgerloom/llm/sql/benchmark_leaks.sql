WITH split AS (
    SELECT
        doc_id, item_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words,
        len(words) AS n_words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
phrases AS (
    SELECT *, list(word) OVER (own ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS n
        FROM split
    )
    WINDOW own AS (PARTITION BY doc_id, item_id ORDER BY n)
),
hits AS (
    SELECT
        doc.doc_id, item.item_id::VARCHAR AS item,
        unnest(range(doc.n, doc.n + len(item.phrase))) AS hit
    FROM phrases AS doc JOIN phrases AS item USING (word)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
        AND len(item.phrase) = least(item.n_words, 10)
        AND doc.phrase[:len(item.phrase)] = item.phrase
)
SELECT
    doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, n_words
