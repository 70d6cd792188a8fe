SELECT metric, date, coalesce(sum(quantity), 0)::TEXT::DOUBLE AS total,
       coalesce(sum(quantity * m), 0)::TEXT::DOUBLE AS by_category,
       coalesce(sum(quantity) FILTER (m IS NULL), 0)::TEXT::DOUBLE AS unmatched,
       coalesce(sum(quantity * (m - 1)), 0)::TEXT::DOUBLE AS multiplied
FROM dated_lines LEFT JOIN (SELECT id, count(*) AS m FROM catalog_rows GROUP BY id) USING (id)
GROUP BY ALL
