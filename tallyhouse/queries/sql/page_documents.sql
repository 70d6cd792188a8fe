SELECT page_id, position, account_id, entity, archived, id, date_text, len(lines) AS n_lines
FROM page_docs
