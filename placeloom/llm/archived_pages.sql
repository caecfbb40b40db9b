WITH payloads AS (
    SELECT page_id, encode(coalesce(html, '')) AS payload FROM pages
), firsts AS (
    SELECT page_id, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN payload_bytes >= 100 AND page_id <> first_id THEN first_id END AS refers_to
FROM firsts
