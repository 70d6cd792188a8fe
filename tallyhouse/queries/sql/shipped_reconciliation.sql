WITH sums AS (
    SELECT id AS item_id,
           coalesce(sum(shipped) FILTER (entity = 'salesorder'), 0) AS ordered,
           coalesce(sum(quantity) FILTER (entity = 'shipment'), 0) AS sent,
           bool_and(entity = 'salesorder') AS orders_only,
           bool_and(entity = 'shipment') AS shipments_only
    FROM pulled_lines WHERE entity <> 'build' GROUP BY id
)
SELECT item_id, ordered::TEXT::DOUBLE AS on_orders, sent::TEXT::DOUBLE AS on_shipments,
       (ordered - sent)::TEXT::DOUBLE AS difference,
       CASE WHEN orders_only THEN 'orders_only' WHEN shipments_only THEN 'shipments_only'
            WHEN ordered = sent THEN 'equal' ELSE 'differs' END AS state
FROM sums
