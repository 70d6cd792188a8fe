SELECT date, s.name AS item, round_even(sum(amount), 2)::TEXT::DOUBLE AS value
FROM sale_lines s JOIN catalog_rows USING (id)
WHERE category IN ('ASSEMBLY', 'PODS') GROUP BY ALL
