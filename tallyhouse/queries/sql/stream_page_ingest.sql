SELECT account_id, metric, date, round_even(sum(quantity), 2)::TEXT::DOUBLE AS value
FROM page_lines WHERE date IS NOT NULL GROUP BY ALL
