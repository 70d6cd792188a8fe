WITH RECURSIVE bearers AS (
    SELECT id, name FROM catalog_rows WHERE name <> ''
    UNION
    SELECT id, name FROM pulled_lines WHERE entity = 'salesorder' AND id IS NOT NULL AND name <> ''
),
reach(id, other) AS (
    SELECT id, id FROM bearers
    UNION
    SELECT r.id, b.id
    FROM reach r JOIN bearers a ON a.id = r.other JOIN bearers b ON b.name = a.name
)
SELECT r.id AS item_id, min(other) AS group_id, count(DISTINCT other) AS n_ids,
       count(DISTINCT name) AS n_names
FROM reach r JOIN bearers b ON b.id = r.other GROUP BY ALL
