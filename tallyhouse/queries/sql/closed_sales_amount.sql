SELECT date, round_even(sum(ordered_amount), 2)::TEXT::DOUBLE AS value
FROM sale_lines WHERE closed GROUP BY ALL
