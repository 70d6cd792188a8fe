SELECT month, category, earlier::TEXT::DOUBLE AS old_units, later::TEXT::DOUBLE AS new_units
FROM (
    SELECT month, i.category, coalesce(sum(quantity) FILTER (i.run = 1), 0) AS earlier,
           coalesce(sum(quantity) FILTER (i.run = 2), 0) AS later
    FROM sale_lines s JOIN run_docs i ON i.entity = 'item' AND i.id = s.id GROUP BY ALL
)
WHERE earlier <> later
