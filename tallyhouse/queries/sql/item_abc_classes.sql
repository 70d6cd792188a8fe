WITH worths AS (
    SELECT id, sum(ordered_amount) AS worth FROM pulled_lines
    WHERE entity = 'salesorder' AND id IS NOT NULL GROUP BY id HAVING worth > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS place, sum(worth) OVER best AS running,
           sum(worth) OVER () AS total
    FROM worths WINDOW best AS (ORDER BY worth DESC, id)
)
SELECT id AS item_id, worth::TEXT::DOUBLE AS value, place,
       running::TEXT::DOUBLE / total::TEXT::DOUBLE AS cumulative_share,
       CASE WHEN (running - worth) * 100 < total * 80 THEN 'A'
            WHEN (running - worth) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
