WITH counts AS (
    SELECT account_id, entity,
           coalesce(sum(n_documents) FILTER (archived = 'no'), 0)::BIGINT AS n_active,
           coalesce(sum(n_documents) FILTER (archived = 'yes'), 0)::BIGINT AS n_archived,
           1 + 200 * (n_active // 200) AS carried_start
    FROM sound_pages GROUP BY account_id, entity
)
SELECT counts.*, count(*) FILTER (archived = 'yes' AND position < carried_start) AS n_skipped
FROM counts LEFT JOIN page_docs USING (account_id, entity)
GROUP BY ALL
