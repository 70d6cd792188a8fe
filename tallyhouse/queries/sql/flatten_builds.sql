SELECT date, id, name, quantity::TEXT::DOUBLE AS quantity FROM pulled_lines WHERE entity = 'build'
