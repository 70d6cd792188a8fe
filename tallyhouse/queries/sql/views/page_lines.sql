SELECT account_id, entity, date, department, closed,
       CASE entity WHEN 'build' THEN 'Units_Built' WHEN 'shipment' THEN 'Units_Shipped'
            ELSE 'Units_Sold' END AS metric,
       TRY_CAST(l ->> '$.item.id' AS BIGINT) AS id, l ->> '$.item.name' AS name,
       TRY_CAST(l ->> '$.quantity' AS DECIMAL(18, 6)) AS quantity,
       TRY_CAST(l ->> '$.unitprice' AS DECIMAL(18, 6)) AS unitprice,
       CASE WHEN entity <> 'salesorder' THEN NULL WHEN closed THEN 0
            ELSE (quantity::DECIMAL(19, 6) - TRY_CAST(l ->> '$.shipped' AS DECIMAL(18, 6)))
                 * unitprice END AS amount
FROM (SELECT account_id, entity, date, department, closed, unnest(lines) AS l FROM page_docs)
