SELECT account_id, date, id, name, quantity::TEXT::DOUBLE AS quantity,
       amount::TEXT::DOUBLE AS amount, department, closed
FROM page_lines WHERE entity = 'salesorder'
