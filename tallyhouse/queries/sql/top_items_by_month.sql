SELECT month, category, (row_number() OVER (peers ORDER BY sold DESC, id))::INT AS place,
       id AS item_id, sold::TEXT::DOUBLE AS units,
       units / (sum(sold) OVER peers)::TEXT::DOUBLE AS share
FROM (SELECT month, id, sum(quantity) AS sold FROM sale_lines GROUP BY ALL HAVING sold > 0)
JOIN (SELECT DISTINCT id, category FROM catalog_rows) USING (id)
WINDOW peers AS (PARTITION BY month, category)
QUALIFY place <= 10
