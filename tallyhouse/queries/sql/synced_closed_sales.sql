SELECT account_id, date,
       round_even(sum(quantity::DECIMAL(19, 6) * unitprice), 2)::TEXT::DOUBLE AS value
FROM page_lines
WHERE entity = 'salesorder' AND closed AND date IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM read_pages WHERE is_last AND NOT sound)
GROUP BY ALL
