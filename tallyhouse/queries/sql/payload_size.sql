SELECT coalesce(metric, 'ALL') AS metric, count(*) AS n_records,
       (sum(r.n_bytes + 1) + 1)::BIGINT AS n_bytes, max(r.n_bytes) AS max_record_bytes,
       ceil((sum(r.n_bytes + 1) + 1) / 500000)::BIGINT AS n_pushes
FROM feed_records r GROUP BY ROLLUP (r.metric) HAVING count(*) > 0
