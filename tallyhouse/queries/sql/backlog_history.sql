WITH orders AS (
    SELECT id, update_id, fetched_at, deleted, is_open, department, unshipped
    FROM all_versions WHERE entity = 'salesorder'
),
days AS (
    SELECT unnest(
        generate_series(min(fetched_at)::DATE, max(fetched_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS as_of
    FROM orders
),
standing AS (
    SELECT * FROM days JOIN orders ON fetched_at IS NULL OR fetched_at::DATE <= as_of
    QUALIFY rank() OVER (
        PARTITION BY as_of, id ORDER BY fetched_at DESC NULLS LAST, update_id DESC
    ) = 1
)
SELECT as_of, department, count(*) AS n_orders, coalesce(sum(unshipped), 0)::TEXT::DOUBLE AS amount
FROM standing WHERE is_open AND NOT deleted GROUP BY ALL
