SELECT run, entity, d.id AS document_id, archived, date, department, closed, is_open,
       date_trunc('month', date)::DATE AS month,
       CASE entity WHEN 'build' THEN 'Units_Built' WHEN 'shipment' THEN 'Units_Shipped'
            ELSE 'Units_Sold' END AS metric,
       l.item.id AS id, l.item.name AS name, l.quantity AS quantity, l.shipped AS shipped,
       l.unitprice AS unitprice, l.quantity::DECIMAL(19, 6) * l.unitprice AS ordered_amount,
       CASE WHEN closed THEN 0 ELSE (l.quantity::DECIMAL(19, 6) - l.shipped) * l.unitprice END
           AS amount
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS l FROM run_docs) d
