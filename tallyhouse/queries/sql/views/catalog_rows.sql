SELECT id, name, category FROM pulled_docs WHERE entity = 'item'
