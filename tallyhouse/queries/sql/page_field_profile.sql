WITH docs AS (
    SELECT account_id, entity, unnest(TRY(body::JSON) -> '$.data[*]') AS d FROM api_pages
),
entries AS (SELECT *, unnest(json_keys(d)) AS field, unnest(json_type(d, '$.*')) AS kind FROM docs)
SELECT entity, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS n_documents, count(DISTINCT account_id) AS n_accounts,
       list_contains(CASE entity WHEN 'build' THEN ['id', 'date', 'outputs']
                          WHEN 'item' THEN ['id', 'name', 'category']
                          WHEN 'salesorder' THEN ['id', 'date', 'department', 'closed', 'lines']
                          WHEN 'shipment' THEN ['id', 'date', 'lines']
                          ELSE ['id', 'date', 'closed'] END, field) AS declared
FROM entries GROUP BY ALL
