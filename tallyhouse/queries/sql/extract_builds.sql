SELECT account_id, date, id, name, quantity::TEXT::DOUBLE AS quantity
FROM page_lines WHERE entity = 'build'
