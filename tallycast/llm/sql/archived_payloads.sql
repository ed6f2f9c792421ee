-- What reading the archives back must give: each page's payload, and the response that it revisits, if any.
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_copy
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < last_copy, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', last_copy, NULL) AS refers_to
FROM payloads
