WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM api_pages),
checked AS (
    SELECT *, coalesce(json_type(j) = 'OBJECT', false)
        AND ['NULL', 'VARCHAR'] @> [json_type(j, '$.status'), json_type(j, '$.message')]
        AND ['NULL', 'ARRAY'] @> [json_type(j, '$.data')]
        AND ['NULL', 'OBJECT'] @> json_type(j, '$.data[*]')
        AND ['NULL', 'BIGINT', 'UBIGINT']
            @> ([json_type(j, '$.count')] || json_type(j, '$.data[*].id'))
        AND ['NULL', 'VARCHAR'] @> CASE entity WHEN 'item' THEN json_type(j, '$.data[*].name')
                                        ELSE json_type(j, '$.data[*].date') END
        AND (entity NOT IN ('salesorder', 'workorder')
             OR ['NULL', 'BOOLEAN'] @> json_type(j, '$.data[*].closed'))
        AND ['NULL', 'ARRAY'] @> json_type(lists, '$[*]')
        AND ['NULL', 'OBJECT'] @> (json_type(lists, '$[*][*]') || json_type(lists, '$[*][*].item'))
        AND ['NULL', 'BIGINT', 'UBIGINT'] @> json_type(lists, '$[*][*].item.id')
        AND ['NULL', 'VARCHAR'] @> json_type(lists, '$[*][*].item.name')
        AND ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'] @> json_type(lists, '$[*][*].quantity')
        AND (entity <> 'salesorder' OR ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']
             @> (json_type(lists, '$[*][*].shipped') || json_type(lists, '$[*][*].unitprice')))
        AS readable
    FROM (
        SELECT *, to_json(CASE WHEN entity = 'build' THEN j -> '$.data[*].outputs'
                               WHEN entity IN ('salesorder', 'shipment') THEN j -> '$.data[*].lines'
                               ELSE [] END) AS lists
        FROM p
    )
)
SELECT * EXCLUDE (lists),
       CASE WHEN readable THEN j ->> '$.status' END AS status,
       CASE WHEN readable THEN j ->> '$.message' END AS message,
       CASE WHEN readable THEN TRY_CAST(j ->> '$.count' AS BIGINT) END AS stated_count,
       CASE WHEN readable THEN coalesce(json_array_length(j, '$.data'), 0)::BIGINT END
           AS n_documents,
       status IS NOT DISTINCT FROM 'ok' AS sound,
       sound AND stated_count IS NOT DISTINCT FROM 200 AS is_full,
       row_number() OVER (
           PARTITION BY account_id, entity, archived, start ORDER BY fetched_at DESC, page_id DESC
       ) = 1 AS is_last
FROM checked
