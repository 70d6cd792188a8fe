WITH days AS (
    SELECT entity, id, date, sum(quantity) AS units FROM dated_lines
    WHERE entity <> 'salesorder' AND id IS NOT NULL AND quantity > 0 GROUP BY ALL
),
stretches AS (
    SELECT *, sum(units) OVER (PARTITION BY entity, id ORDER BY date) AS high, high - units AS low
    FROM days
),
waits AS (
    SELECT id, least(b.high, s.high) - greatest(b.low, s.low) AS units, s.date - b.date AS waited
    FROM stretches b JOIN stretches s USING (id)
    WHERE b.entity = 'build' AND s.entity = 'shipment' AND b.low < s.high AND s.low < b.high
)
SELECT id AS item_id, sum(units)::TEXT::DOUBLE AS matched_units,
       sum(units * waited)::TEXT::DOUBLE / matched_units AS mean_days, max(waited)::INT AS max_days
FROM waits GROUP BY id
