SELECT id AS item_id, date, made::TEXT::DOUBLE AS built, sent::TEXT::DOUBLE AS shipped,
       (sum(made - sent) OVER (PARTITION BY id ORDER BY date))::TEXT::DOUBLE AS balance
FROM (
    SELECT id, date, coalesce(sum(quantity) FILTER (entity = 'build'), 0) AS made,
           coalesce(sum(quantity) FILTER (entity = 'shipment'), 0) AS sent
    FROM dated_lines WHERE entity <> 'salesorder' AND id IS NOT NULL GROUP BY ALL
)
