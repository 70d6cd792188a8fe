SELECT metric, date, dimension, member,
       coalesce(max(f.value) FILTER (run = 2), 0)::TEXT::DOUBLE AS value
FROM run_feed f
GROUP BY ALL HAVING max(f.value) FILTER (run = 1) IS DISTINCT FROM max(f.value) FILTER (run = 2)
