SELECT date, category, round_even(sum(quantity), 2)::TEXT::DOUBLE AS value
FROM sale_lines JOIN catalog_rows USING (id) GROUP BY ALL
