WITH l AS (SELECT * FROM page_lines WHERE date IS NOT NULL),
matched AS (
    SELECT l.*, i.category
    FROM l JOIN page_docs i ON i.entity = 'item' AND i.account_id = l.account_id AND i.id = l.id
),
feed AS (
    SELECT account_id, 'Open_Sales_Orders_Amount' AS metric, date, NULL::TEXT AS dimension,
           NULL::TEXT AS member, round_even(sum(amount), 6)::DECIMAL(38, 6) AS value
    FROM l WHERE entity = 'salesorder' GROUP BY ALL
    UNION ALL
    SELECT account_id, 'Open_Work_Orders', date, NULL, NULL, count(*) FILTER (closed IS NOT TRUE)
    FROM page_docs WHERE entity = 'workorder' AND date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT account_id, metric, date, NULL, NULL, round_even(sum(quantity), 2)::DECIMAL(38, 6)
    FROM l GROUP BY ALL
    UNION ALL
    SELECT account_id, metric, date, 'Category', category,
           round_even(sum(quantity), 2)::DECIMAL(38, 6)
    FROM matched GROUP BY ALL
    UNION ALL
    SELECT account_id, unnest(['Units_Sold', 'Sales_Orders_Amount']), date, dimension, member,
           unnest([round_even(sum(quantity), 2)::DECIMAL(38, 6),
                   round_even(sum(amount), 2)::DECIMAL(38, 6)])
    FROM (
        SELECT account_id, date, 'Department' AS dimension, department AS member, quantity, amount
        FROM l WHERE entity = 'salesorder'
        UNION ALL
        SELECT account_id, date, 'Item', name, quantity, amount
        FROM matched WHERE entity = 'salesorder' AND category IN ('ASSEMBLY', 'PODS')
    )
    GROUP BY account_id, date, dimension, member
)
SELECT account_id, metric, date, dimension, member, value::TEXT::DOUBLE AS value
FROM feed
WHERE value IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM read_pages WHERE is_last AND NOT sound)
