WITH chunks AS (
    SELECT target_bytes, ceil(n / ceil(size / target_bytes))::BIGINT AS chunk_length,
           pos // chunk_length AS chunk, 10 + sum(n_bytes + 1) AS body_bytes
    FROM (SELECT *, unnest(range(500000, 0, -10000)) AS target_bytes FROM numbered_records)
    GROUP BY ALL
),
attempts AS (
    SELECT (51 - target_bytes // 10000)::INT AS attempt, target_bytes, chunk_length,
           count(*) AS n_chunks, max(body_bytes)::BIGINT AS max_body_bytes,
           max(body_bytes) <= 500000 AS fits
    FROM chunks GROUP BY ALL
)
SELECT * FROM attempts WHERE attempt <= coalesce((SELECT min(attempt) FROM attempts WHERE fits), 50)
