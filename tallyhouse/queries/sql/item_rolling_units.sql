SELECT id AS item_id, date, sold::TEXT::DOUBLE AS units,
       (sum(sold) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::TEXT::DOUBLE AS units_7d,
       (sum(sold) OVER (days RANGE INTERVAL 27 DAY PRECEDING))::TEXT::DOUBLE AS units_28d
FROM (
    SELECT id, date, coalesce(sum(quantity), 0) AS sold
    FROM sale_lines WHERE id IS NOT NULL GROUP BY ALL
)
WINDOW days AS (PARTITION BY id ORDER BY date)
