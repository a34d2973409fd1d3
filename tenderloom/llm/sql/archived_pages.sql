WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    -- Every five hexadecimal digits make four base32 characters.
    array_to_string([
        substr(
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            ((('0x' || substr(hex_digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1,
            1
        )
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
