SELECT date, id, is_open::INT AS is_open FROM pulled_docs WHERE entity = 'workorder'
