WITH versions AS (
    SELECT id, fetched_at, deleted, name, category,
           if(deleted, ['deleted'], ['live', name, category]) AS state
    FROM all_versions WHERE entity = 'item'
    QUALIFY row_number() OVER (
        PARTITION BY id, fetched_at
        ORDER BY update_id DESC, archived DESC, name DESC NULLS LAST, category DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST)
)
SELECT id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST) AS valid_to,
       name, category
FROM changes QUALIFY NOT deleted
