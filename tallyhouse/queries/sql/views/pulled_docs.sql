SELECT * FROM all_versions WHERE update_id IS NULL
