SELECT *, count(*) OVER () AS n, sum(n_bytes + 1) OVER () + 1 AS size,
       row_number() OVER (ORDER BY metric, dimension NULLS FIRST, date, member NULLS FIRST) - 1
           AS pos
FROM feed_records
