SELECT date, category, round_even(sum(quantity), 2)::TEXT::DOUBLE AS value
FROM dated_lines JOIN catalog_rows USING (id) WHERE entity = 'shipment' GROUP BY ALL
