SELECT date, round_even(sum(quantity), 2)::TEXT::DOUBLE AS value
FROM dated_lines WHERE entity = 'build' GROUP BY ALL
