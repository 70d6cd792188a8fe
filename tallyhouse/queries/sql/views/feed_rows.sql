SELECT * EXCLUDE (run) FROM run_feed WHERE run = 1
