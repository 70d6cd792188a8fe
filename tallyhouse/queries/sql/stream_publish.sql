SELECT date, department, round_even(sum(quantity), 2)::TEXT::DOUBLE AS value
FROM sale_lines WHERE quantity IS NOT NULL GROUP BY ALL
