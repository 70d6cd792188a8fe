SELECT date, count(*) FILTER (is_open) AS value
FROM pulled_docs WHERE entity = 'workorder' AND date IS NOT NULL GROUP BY ALL
