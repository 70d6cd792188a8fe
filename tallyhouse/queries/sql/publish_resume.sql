SELECT metric, dimension, count(*) AS n_records, sum(value)::TEXT::DOUBLE AS total,
       min(date) AS first_date, max(date) AS last_date
FROM feed_rows WHERE value IS NOT NULL GROUP BY ALL
