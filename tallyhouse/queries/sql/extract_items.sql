SELECT account_id, id, name, category FROM page_docs WHERE entity = 'item'
