SELECT page_id,
       CASE WHEN NOT readable THEN 'corrupt' WHEN NOT sound THEN 'error'
            WHEN coalesce(stated_count, 0) = 0 THEN 'empty' ELSE 'ok' END AS label,
       CASE WHEN NOT sound THEN message END AS message,
       sound AND coalesce(stated_count, 0) <> n_documents AS miscounted, is_last
FROM read_pages
