WITH l AS (SELECT * FROM run_lines WHERE date IS NOT NULL),
matched AS (
    SELECT l.*, i.category
    FROM l JOIN run_docs i ON i.entity = 'item' AND i.run = l.run AND i.id = l.id
)
SELECT run, 'Open_Sales_Orders_Amount' AS metric, date, NULL::TEXT AS dimension,
       NULL::TEXT AS member, round_even(sum(amount), 6)::DECIMAL(38, 6) AS value
FROM l WHERE entity = 'salesorder' GROUP BY ALL
UNION ALL
SELECT run, 'Open_Work_Orders', date, NULL, NULL, count(*) FILTER (closed IS NOT TRUE)
FROM run_docs WHERE entity = 'workorder' AND date IS NOT NULL GROUP BY ALL
UNION ALL
SELECT run, metric, date, NULL, NULL, round_even(sum(quantity), 2)::DECIMAL(38, 6)
FROM l GROUP BY ALL
UNION ALL
SELECT run, metric, date, 'Category', category, round_even(sum(quantity), 2)::DECIMAL(38, 6)
FROM matched GROUP BY ALL
UNION ALL
SELECT run, unnest(['Units_Sold', 'Sales_Orders_Amount']), date, dimension, member,
       unnest([round_even(sum(quantity), 2)::DECIMAL(38, 6),
               round_even(sum(amount), 2)::DECIMAL(38, 6)])
FROM (
    SELECT run, date, 'Department' AS dimension, department AS member, quantity, amount
    FROM l WHERE entity = 'salesorder'
    UNION ALL
    SELECT run, date, 'Item', name, quantity, amount
    FROM matched WHERE entity = 'salesorder' AND category IN ('ASSEMBLY', 'PODS')
)
GROUP BY run, date, dimension, member
