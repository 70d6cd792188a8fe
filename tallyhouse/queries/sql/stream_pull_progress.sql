SELECT account_id, entity, archived, bool_or(outcome = 'end') AS complete,
       max(start) FILTER (outcome = 'failed') AS next_start,
       count(*) FILTER (outcome <> 'failed') AS n_pages,
       coalesce(sum(n_documents) FILTER (outcome <> 'failed'), 0)::BIGINT AS n_documents
FROM chain_walks SEMI JOIN api_pages USING (account_id, entity, archived)
GROUP BY ALL
