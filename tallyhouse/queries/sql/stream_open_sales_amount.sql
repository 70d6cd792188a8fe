SELECT date, round_even(sum(amount), 6)::TEXT::DOUBLE AS value
FROM run_lines WHERE run = 2 AND entity = 'salesorder' AND date IS NOT NULL GROUP BY ALL
