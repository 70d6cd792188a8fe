SELECT account_id, count(*) AS n_pages, count(*) FILTER (NOT sound) AS n_unsound,
       coalesce(max(problems), 0) AS n_chain_problems,
       coalesce(sum(p.n_documents) FILTER (sound), 0)::BIGINT AS n_documents,
       max(fetched_at) AS last_fetched_at,
       CASE WHEN n_unsound > 0 THEN 'rejected' WHEN n_chain_problems > 0 THEN 'broken'
            ELSE 'complete' END AS status
FROM read_pages p
LEFT JOIN (SELECT account_id, count(*) AS problems FROM chain_problems GROUP BY 1)
    USING (account_id)
WHERE is_last
GROUP BY account_id
