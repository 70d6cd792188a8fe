-- Every document of the pull and every update, in one shape, with the business rules applied.
SELECT entity, id, archived, update_id, fetched_at, coalesce(deleted, false) AS deleted,
       date AS date_text, name, closed, closed IS NOT TRUE AS is_open, lines,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
            THEN TRY_CAST(left(date, 10) AS DATE) END AS date,
       CASE WHEN TRY(json_type(department)) = 'OBJECT' THEN department ->> '$.name'
            ELSE 'Not set' END AS department,
       CASE WHEN TRY(len(json_keys(category))) > 0 THEN category ->> '$.name'
            ELSE 'Not Set' END AS category,
       list_sum([(l.quantity::DECIMAL(19, 6) - l.shipped) * l.unitprice FOR l IN lines])
           AS unshipped
FROM (
    SELECT 'salesorder' AS entity, * FROM salesorder_docs
    UNION ALL BY NAME SELECT 'shipment' AS entity, * FROM shipment_docs
    UNION ALL BY NAME SELECT 'build' AS entity, id, date, outputs AS lines, archived FROM build_docs
    UNION ALL BY NAME SELECT 'workorder' AS entity, * FROM workorder_docs
    UNION ALL BY NAME SELECT 'item' AS entity, * FROM item_docs
    UNION ALL BY NAME SELECT DISTINCT 'salesorder' AS entity, * FROM salesorder_updates
    UNION ALL BY NAME SELECT DISTINCT 'workorder' AS entity, * FROM workorder_updates
    UNION ALL BY NAME SELECT DISTINCT 'item' AS entity, * FROM item_updates
)
