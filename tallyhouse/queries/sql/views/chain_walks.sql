-- Each chain followed from its first page for as long as pages are full.
WITH RECURSIVE walk AS (
    SELECT *, 1::BIGINT AS start FROM all_chains
    UNION ALL
    SELECT account_id, entity, archived, start + 200
    FROM walk JOIN sound_pages USING (account_id, entity, archived, start)
    WHERE is_full
)
SELECT account_id, entity, archived, start, page_id, n_documents,
       CASE WHEN is_full THEN 'more' WHEN sound THEN 'end' ELSE 'failed' END AS outcome
FROM walk
LEFT JOIN (SELECT * FROM read_pages WHERE is_last) USING (account_id, entity, archived, start)
