SELECT document_id AS order_id, id AS item_id, price::TEXT::DOUBLE AS unitprice,
       usual::TEXT::DOUBLE AS usual_price, count(*) AS n_lines,
       coalesce(sum(amount), 0)::TEXT::DOUBLE AS open_amount
FROM (
    SELECT document_id, id, amount, unitprice::DECIMAL(24, 6) AS price,
           quantile_disc(price, 0.5) OVER (PARTITION BY id) AS usual
    FROM pulled_lines WHERE entity = 'salesorder' AND id IS NOT NULL AND unitprice IS NOT NULL
)
WHERE usual > 0 AND (price >= 10 * usual OR 10 * price <= usual)
GROUP BY ALL
