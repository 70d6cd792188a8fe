WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM pulled_docs
),
facts AS (
    SELECT entity, date, quantity, amount FROM dated_lines
    UNION ALL
    SELECT entity, date, NULL, NULL FROM pulled_docs WHERE entity = 'workorder' AND is_open
)
SELECT date,
       coalesce(sum(quantity) FILTER (entity = 'build'), 0)::TEXT::DOUBLE AS units_built,
       coalesce(sum(quantity) FILTER (entity = 'shipment'), 0)::TEXT::DOUBLE AS units_shipped,
       coalesce(sum(quantity) FILTER (entity = 'salesorder'), 0)::TEXT::DOUBLE AS units_sold,
       coalesce(sum(amount), 0)::TEXT::DOUBLE AS open_amount,
       count(*) FILTER (entity = 'workorder') AS open_work_orders
FROM calendar LEFT JOIN facts USING (date) GROUP BY ALL
