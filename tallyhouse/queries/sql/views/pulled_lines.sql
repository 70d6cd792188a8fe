SELECT * FROM run_lines WHERE run = 1
