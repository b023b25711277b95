"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS html FROM pages),
ranked AS (
    SELECT *, strlen(html) >= 1000 AND rank() OVER latest > 1 AS revisits,
           first_value(page_id) OVER latest AS response_id
    FROM payloads
    WINDOW latest AS (PARTITION BY html ORDER BY page_id DESC NULLS LAST, url DESC NULLS LAST)
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, response_id, NULL) AS refers_to
FROM ranked
"""
