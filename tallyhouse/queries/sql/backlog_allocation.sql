WITH stocks AS (
    SELECT id, sum(CASE entity WHEN 'build' THEN quantity ELSE -quantity END) AS stock
    FROM dated_lines WHERE entity <> 'salesorder' GROUP BY ALL
),
demands AS (
    SELECT id, date, document_id AS order_id, sum(quantity::DECIMAL(19, 6) - shipped) AS wanted
    FROM sale_lines WHERE is_open AND quantity > shipped AND id IS NOT NULL GROUP BY ALL
),
served AS (
    SELECT *, sum(wanted) OVER (PARTITION BY id ORDER BY date, order_id) - wanted AS earlier,
           least(wanted, greatest(0, coalesce(stock, 0) - earlier)) AS given
    FROM demands LEFT JOIN stocks USING (id)
)
SELECT id AS item_id, date, order_id, wanted::TEXT::DOUBLE AS demand,
       given::TEXT::DOUBLE AS allocated, (wanted - given)::TEXT::DOUBLE AS shortfall
FROM served
