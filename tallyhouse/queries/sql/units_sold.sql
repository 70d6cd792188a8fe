SELECT date, round_even(sum(quantity), 2)::TEXT::DOUBLE AS value FROM sale_lines GROUP BY ALL
