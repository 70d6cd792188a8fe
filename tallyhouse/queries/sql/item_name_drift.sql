WITH used AS (
    SELECT id, name, count(*) AS n_lines, coalesce(sum(quantity), 0)::TEXT::DOUBLE AS quantity
    FROM pulled_lines WHERE entity = 'salesorder' AND name IS NOT NULL GROUP BY ALL
)
SELECT id AS item_id, used.name AS line_name, n_lines, quantity,
       coalesce(bool_or(trim(lower(nfc_normalize(used.name)), ' ')
                        = trim(lower(nfc_normalize(i.name)), ' ')), false) AS cosmetic
FROM used JOIN catalog_rows i USING (id)
GROUP BY ALL HAVING count(*) FILTER (i.name = used.name) = 0
