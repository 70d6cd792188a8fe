SELECT table_name, count(r.entity) AS n_rows, count(DISTINCT id) AS n_ids, min(date) AS first_date,
       max(date) AS last_date, sum(quantity)::TEXT::DOUBLE AS quantity
FROM (VALUES ('build', 'builds'), ('item', 'items'), ('salesorder', 'sales'),
             ('shipment', 'shipments'), ('workorder', 'work_orders')) AS t(entity, table_name)
LEFT JOIN (
    SELECT entity, id, date, quantity FROM pulled_lines
    UNION ALL SELECT entity, id, date, NULL FROM pulled_docs WHERE entity IN ('item', 'workorder')
) r ON r.entity = t.entity
GROUP BY ALL
