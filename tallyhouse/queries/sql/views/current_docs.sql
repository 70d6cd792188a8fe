SELECT * FROM all_versions
QUALIFY rank() OVER (
    PARTITION BY entity, id ORDER BY fetched_at DESC NULLS LAST, update_id DESC
) = 1 AND NOT deleted
