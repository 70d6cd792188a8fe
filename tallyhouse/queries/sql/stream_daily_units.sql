WITH docs AS (SELECT DISTINCT entity, id, date_text, date, lines FROM pulled_docs),
sums AS (SELECT entity, date, list_sum([l.quantity FOR l IN lines]) AS units FROM docs)
SELECT date, count(*) FILTER (entity = 'build') AS n_builds,
       count(*) FILTER (entity = 'shipment') AS n_shipments,
       coalesce(sum(units) FILTER (entity = 'build'), 0)::TEXT::DOUBLE AS units_built,
       coalesce(sum(units) FILTER (entity = 'shipment'), 0)::TEXT::DOUBLE AS units_shipped
FROM sums WHERE entity IN ('build', 'shipment') AND date IS NOT NULL GROUP BY ALL
