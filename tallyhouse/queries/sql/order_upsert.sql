SELECT id, update_id, date_text, closed, archived, coalesce(len(lines), 0) AS n_lines,
       if(closed, 0, coalesce(unshipped, 0))::TEXT::DOUBLE AS open_amount
FROM current_docs WHERE entity = 'salesorder'
