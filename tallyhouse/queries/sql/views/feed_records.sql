SELECT metric, date, dimension, member,
       '{"$' || metric || '":' || value::TEXT || ',"date":"' || date::TEXT || '"'
           || coalesce(',"' || dimension || '":' || coalesce(to_json(member)::TEXT, 'null'), '')
           || '}' AS record,
       strlen(record) AS n_bytes
FROM feed_rows
WHERE value IS NOT NULL
