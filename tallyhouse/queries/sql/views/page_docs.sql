SELECT page_id, account_id, entity, archived, start + place - 1 AS position,
       TRY_CAST(d ->> '$.id' AS BIGINT) AS id, d ->> '$.name' AS name,
       CASE WHEN entity <> 'item' THEN d ->> '$.date' END AS date_text,
       CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND date_text NOT LIKE '0000%'
            THEN TRY_CAST(left(date_text, 10) AS DATE) END AS date,
       CASE WHEN json_type(d, '$.department') = 'OBJECT' THEN d ->> '$.department.name'
            ELSE 'Not set' END AS department,
       CASE WHEN len(json_keys(d, '$.category')) > 0 THEN d ->> '$.category.name'
            ELSE 'Not Set' END AS category,
       TRY_CAST(d ->> '$.closed' AS BOOLEAN) AS closed,
       (CASE WHEN entity = 'build' THEN d -> '$.outputs'
             WHEN entity IN ('salesorder', 'shipment') THEN d -> '$.lines' END)::JSON[] AS lines
FROM (
    SELECT page_id, account_id, entity, archived, start, unnest(j -> '$.data[*]') AS d,
           generate_subscripts(j -> '$.data[*]', 1) AS place
    FROM sound_pages
)
