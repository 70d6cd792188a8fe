SELECT metric, date, dimension, member, value::TEXT::DOUBLE AS value FROM feed_rows
