WITH payloads AS (
    SELECT
        page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page,
        payload_bytes >= 100 AND first_page < page_id AS is_revisit
    FROM pages
)
SELECT
    page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_page, NULL) AS refers_to,
    url
FROM payloads
