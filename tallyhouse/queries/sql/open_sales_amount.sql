SELECT date, round_even(sum(amount), 6)::TEXT::DOUBLE AS value FROM sale_lines GROUP BY ALL
