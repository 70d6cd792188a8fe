SELECT entity, id, fault, count(*) AS n
FROM (
    SELECT entity, id, 'bad_date' AS fault FROM pulled_docs WHERE entity <> 'item' AND date IS NULL
    UNION ALL
    SELECT entity, id, 'null_lines' FROM pulled_docs
    WHERE entity NOT IN ('item', 'workorder') AND lines IS NULL
    UNION ALL SELECT entity, document_id, 'no_item' FROM pulled_lines WHERE id IS NULL
    UNION ALL SELECT entity, document_id, 'no_quantity' FROM pulled_lines WHERE quantity IS NULL
    UNION ALL
    SELECT entity, document_id, 'no_amount' FROM pulled_lines
    WHERE entity = 'salesorder' AND is_open AND (shipped IS NULL OR unitprice IS NULL)
)
GROUP BY ALL
