SELECT account_id, entity, archived, start, coalesce(strlen(body), 0) AS n_bytes, readable, status,
       stated_count, n_documents
FROM read_pages WHERE is_last
