SELECT id, name, category FROM catalog_rows
