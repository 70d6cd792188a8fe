-- The documents as a first run sees them, and as a second one does after the updates.
SELECT 1 AS run, * FROM pulled_docs UNION ALL SELECT 2, * FROM current_docs
