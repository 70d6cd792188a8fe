SELECT batch_id, n_records, strlen(body) AS body_bytes, sha256(body) AS body_sha256,
       strlen(body) <= 500000 AS fits
FROM (
    SELECT pos // ceil(n / ceil(size / 500000))::BIGINT AS batch_id, count(*) AS n_records,
           '{"data":[' || string_agg(record, ',' ORDER BY pos) || ']}' AS body
    FROM numbered_records GROUP BY 1
)
