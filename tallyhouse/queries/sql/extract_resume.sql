SELECT account_id, entity, count(page) AS n_pages, count(*) - count(page) AS n_rows,
       sum(quantity)::TEXT::DOUBLE AS quantity
FROM (
    SELECT account_id, entity, 1 AS page FROM sound_pages
    UNION ALL BY NAME SELECT account_id, entity, quantity FROM page_lines
    UNION ALL BY NAME SELECT account_id, entity FROM page_docs WHERE entity IN ('item', 'workorder')
)
GROUP BY ALL
