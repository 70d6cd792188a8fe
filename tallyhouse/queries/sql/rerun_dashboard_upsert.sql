SELECT metric, date, dimension, member, coalesce(later, earlier)::TEXT::DOUBLE AS value,
       earlier::TEXT::DOUBLE AS old_value,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN later IS NULL THEN 'stale'
            WHEN earlier = later THEN 'unchanged' ELSE 'changed' END AS state
FROM (
    SELECT metric, date, dimension, member,
           max(value) FILTER (run = 1) AS earlier, max(value) FILTER (run = 2) AS later
    FROM run_feed WHERE value IS NOT NULL GROUP BY ALL
)
