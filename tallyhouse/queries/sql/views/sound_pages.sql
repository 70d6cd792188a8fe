SELECT * FROM read_pages WHERE is_last AND sound
