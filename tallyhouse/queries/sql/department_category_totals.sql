SELECT month,
       ['both', 'department', 'category', 'total'][grouping(department, category) + 1] AS level,
       department, category, coalesce(sum(quantity), 0)::TEXT::DOUBLE AS units,
       coalesce(sum(amount), 0)::TEXT::DOUBLE AS amount
FROM sale_lines JOIN catalog_rows USING (id)
GROUP BY month, CUBE (department, category)
