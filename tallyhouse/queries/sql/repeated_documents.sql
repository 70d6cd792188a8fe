WITH receipts AS (
    SELECT 'salesorder' AS entity, id, archived,
           dense_rank() OVER (ORDER BY date, department, closed, lines) AS content
    FROM salesorder_docs
    UNION ALL
    SELECT 'shipment', id, archived, dense_rank() OVER (ORDER BY date, lines) FROM shipment_docs
    UNION ALL
    SELECT 'build', id, archived, dense_rank() OVER (ORDER BY date, outputs) FROM build_docs
    UNION ALL
    SELECT 'workorder', id, archived, dense_rank() OVER (ORDER BY date, closed) FROM workorder_docs
    UNION ALL
    SELECT 'item', id, archived, dense_rank() OVER (ORDER BY name, category) FROM item_docs
)
SELECT entity, id, count(*) FILTER (archived = 'no') AS n_active,
       count(*) FILTER (archived = 'yes') AS n_archived, count(DISTINCT content) AS n_versions
FROM receipts GROUP BY ALL HAVING count(*) > 1
