SELECT date, department, round_even(sum(amount), 2)::TEXT::DOUBLE AS value
FROM sale_lines GROUP BY ALL
