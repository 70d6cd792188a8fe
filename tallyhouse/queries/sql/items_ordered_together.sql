WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n, count(DISTINCT document_id) OVER () AS n_all
    FROM (
        SELECT DISTINCT document_id, id FROM pulled_lines
        WHERE entity = 'salesorder' AND id IS NOT NULL
    )
)
SELECT a.id AS item_a, b.id AS item_b, count(*) AS n_orders, a.n AS n_a, b.n AS n_b,
       count(*) * a.n_all / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.document_id = b.document_id AND a.id < b.id
GROUP BY a.id, b.id, a.n, b.n, a.n_all
HAVING count(*) >= 3
