SELECT account_id, date, id, (closed IS NOT TRUE)::INT AS is_open
FROM page_docs WHERE entity = 'workorder'
