SELECT entity, id AS item_id, count(*) AS n_lines,
       coalesce(sum(quantity), 0)::TEXT::DOUBLE AS quantity,
       min(date) AS first_date, max(date) AS last_date
FROM pulled_lines ANTI JOIN catalog_rows USING (id) GROUP BY ALL
