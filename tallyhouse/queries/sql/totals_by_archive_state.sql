SELECT metric, date,
       coalesce(sum(quantity) FILTER (archived = 'no'), 0)::TEXT::DOUBLE AS active_units,
       coalesce(sum(quantity) FILTER (archived = 'yes'), 0)::TEXT::DOUBLE AS archived_units,
       coalesce(sum(quantity), 0)::TEXT::DOUBLE AS total_units
FROM dated_lines GROUP BY ALL
