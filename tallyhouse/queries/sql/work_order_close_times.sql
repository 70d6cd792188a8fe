WITH seen AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, update_id) AS turn
    FROM all_versions
    WHERE entity = 'workorder' AND update_id IS NOT NULL AND NOT deleted
      AND id NOT IN (SELECT id FROM workorder_docs WHERE closed)
)
SELECT id, date, fetched_at::DATE AS closed_on, (closed_on - date)::INT AS days_open,
       EXISTS (FROM seen later WHERE later.id = s.id AND later.turn > s.turn AND later.is_open)
           AS reopened
FROM seen s WHERE closed QUALIFY turn = min(turn) OVER (PARTITION BY id)
