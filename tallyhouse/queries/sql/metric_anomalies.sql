WITH days AS (
    SELECT department, date, coalesce(sum(quantity), 0)::DECIMAL(38, 8) AS sold
    FROM sale_lines GROUP BY ALL
),
centred AS (
    SELECT *, median(sold) OVER (PARTITION BY department, dayofweek(date)) AS centre FROM days
)
SELECT department, date, sold::TEXT::DOUBLE AS units, centre::TEXT::DOUBLE AS median,
       spread::TEXT::DOUBLE AS mad
FROM (
    SELECT *, median(abs(sold - centre)) OVER peers AS spread, count(*) OVER peers AS n
    FROM centred WINDOW peers AS (PARTITION BY department, dayofweek(date))
)
WHERE n >= 8 AND spread > 0 AND abs(sold - centre) > 5 * spread
