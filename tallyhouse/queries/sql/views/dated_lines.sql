SELECT * FROM pulled_lines WHERE date IS NOT NULL
